"""Column functions: generic helpers (``columns``) and survey presets (``survey``)."""
