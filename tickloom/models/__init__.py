"""Price models: ridge regressions on relative price change, fitted from distributed aggregates and stored as table rows."""
