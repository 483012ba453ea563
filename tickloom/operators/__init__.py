"""DataFrame transformations that process all tickers and accounts at once and never read the system clock."""
