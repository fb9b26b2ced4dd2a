"""Rating and forecasting models trained on game results."""
