"""Statistical models of tipping and demand."""
