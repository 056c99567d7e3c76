"""Analytics on the ingested time series and the request log."""
