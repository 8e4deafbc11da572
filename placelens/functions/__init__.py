"""Column-level building blocks: geometry, calendar, codecs, parsing."""
