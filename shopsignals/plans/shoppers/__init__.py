"""Shopper behavior analytics: sessions, the purchase funnel, and cart abandonment and conversion."""
