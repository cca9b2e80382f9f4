"""Site traffic analytics: page views, unique visitors, retention and forecasts."""
