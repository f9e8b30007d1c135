"""Direction, spread, volatility and regime models. All are trained on history and evaluated on later bars."""
