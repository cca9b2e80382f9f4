"""Item popularity analytics: rankings, trends and recommendations."""
