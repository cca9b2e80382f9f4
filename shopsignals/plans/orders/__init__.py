"""Order payment analytics: status, timeouts and time to pay."""
