"""Topic, service and fleet reports, implemented as DataFrame transformations."""
