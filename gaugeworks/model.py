"""Data model definitions shared by all jobs.

A *series* is identified by a gauge family and seven labels. Label comparison is null-safe and
sensitive to case and whitespace. A null label is distinct from an empty string.
"""

LABELS = ("host", "component", "farm", "metric", "interval_label", "info", "port")
SERIES = ("family", *LABELS)
SERIES_SCHEMA = ", ".join(f"{name} string" for name in SERIES)

# A gauge that isn't updated within this period expires and is no longer exposed.
GAUGE_TTL_SECONDS = 60

# The farm assigned to hosts that match no rule.
FALLBACK_FARM = "other"

# Gauge value for each control daemon role; any other role maps to 0.
ROLE_READINGS = {"active": 1.0, "standby": 0.5, "paused": -1.0}


def wire_name(label: str) -> str:
    """Return the name of a label column in JSON records and exposition text."""
    return "interval" if label == "interval_label" else label
