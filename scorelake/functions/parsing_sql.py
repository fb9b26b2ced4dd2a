"""DuckDB expressions for the parsers in ``parsing``, from which the ``*_sql`` modules are built.

Those modules state what each job returns in plain SQL over the input tables, without regard for
scale. The tests run them on DuckDB and compare.
"""

from collections.abc import Mapping

from scorelake.functions.parsing import MISSING_TOKENS

_NUMBER = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_TIME = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?"


def missing(value: str) -> str:
    """Whether the text is null or spells "no value"."""
    return f"({value} IS NULL OR {value} IN {MISSING_TOKENS})"


def text(value: str) -> str:
    """The text, unless it is missing."""
    return f"CASE WHEN NOT {missing(value)} THEN {value} END"


def number(value: str) -> str:
    """The text as a finite double."""
    parsed = f"TRY_CAST({value} AS DOUBLE)"
    is_number = f"regexp_full_match({value}, '{_NUMBER}') AND isfinite({parsed})"
    return f"CASE WHEN {is_number} THEN {parsed} END"


def integer(value: str) -> str:
    """The text as a whole number."""
    exact = f"TRY_CAST({value} AS DECIMAL(38, 18))"
    is_whole = f"regexp_full_match({value}, '{_NUMBER}') AND {exact} = floor({exact})"
    return f"CASE WHEN {is_whole} THEN TRY_CAST({exact} AS BIGINT) END"


def time(value: str) -> str:
    """The text as an instant: the time on the clock, less the zone's offset."""
    clock = rf"TRY_CAST(regexp_replace({value}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    offset = (
        rf"TRY_CAST(regexp_extract({value}, '(?:\+|(-))(\d\d:\d\d)$', 2) AS INTERVAL)"
    )
    sign = rf"CASE WHEN regexp_matches({value}, '-\d\d:\d\d$') THEN -1 ELSE 1 END"
    instant = f"timezone('UTC', {clock} - {sign} * coalesce({offset}, INTERVAL 0 HOUR))"
    return f"CASE WHEN regexp_full_match({value}, '{_TIME}') THEN {instant} END"


def flag(value: str) -> str:
    """The text as a boolean."""
    return f"CASE lower({value}) WHEN 'true' THEN true WHEN 'false' THEN false END"


PARSERS = {
    "string": text,
    "double": number,
    "bigint": integer,
    "timestamp": time,
    "boolean": flag,
}


def typed(layout: Mapping[str, str]) -> str:
    """A select list that reads each column of ``layout`` as its type."""
    columns = [
        f"{PARSERS[kind](f'{name}::VARCHAR')} AS {name}"
        for name, kind in layout.items()
    ]
    return ", ".join(columns)
