"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = object()


def merge_runs[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs in ascending order. The merge is stable: ties go to the earlier run.

    Each internal node stores the run that lost the comparison there. The winning run's next item
    is only compared with the losers on its path to the root, which takes one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)
    if not n_runs:
        return
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]

    def precedes(run_a: int, run_b: int) -> bool:
        head_a, head_b = heads[run_a], heads[run_b]
        if head_a is _EXHAUSTED or head_b is _EXHAUSTED:
            return head_b is _EXHAUSTED
        return not head_b < head_a if run_a < run_b else head_a < head_b

    # Node n has children 2n and 2n + 1, and the leaf for run r is at n_runs + r.
    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = (n_runs + winner) >> 1
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node >>= 1
