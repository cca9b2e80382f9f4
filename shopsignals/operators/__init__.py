"""Domain-independent operators: windows, rankings, ordered scans, joins and graph algorithms.

Events have a unique arrival sequence number ``seq`` and a timestamp ``event_ts``.
"""
