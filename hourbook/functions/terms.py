"""Infer the billing type of a project or client from its `kind` and `modality` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourbook.functions.text import matches_label, mentions
from hourbook.settings import MAINTENANCE_KIND, PACKAGE_WORD, PROJECT_KIND

# Client type values, as used by the display app.
MONTHLY = "monthly"
PACKAGE = "package"
OTHER = "other"
CLIENT_TYPES = (MONTHLY, PACKAGE, OTHER)


def is_maintenance() -> Column:
    """Return whether hours are sold as a monthly allowance."""
    return matches_label("kind", MAINTENANCE_KIND)


def is_package() -> Column:
    """Return whether hours are sold as a single prepaid package."""
    return matches_label("kind", PROJECT_KIND) & mentions("modality", PACKAGE_WORD)


def inferred_type() -> Column:
    """Return 'monthly' or 'package', defaulting to 'other' for anything else, including nulls."""
    return (
        F.when(is_maintenance(), MONTHLY).when(is_package(), PACKAGE).otherwise(OTHER)
    )
