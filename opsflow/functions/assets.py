"""Column expressions for asset curation.

All rules are plain Column expressions (JVM-side, inside whole-stage
codegen); the business vocabulary lives in :class:`CurationRules` so a
team with other division, team or offering names passes its own values.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Environment names and the rank base each one gives (an environment
# outranks any criticality).
ENVIRONMENT_BASE = {
    "Production": 0,
    "Development": 4,
    "Validation": 8,
    "Pre-production": 12,
    "Pre-Production": 12,
}

# Criticality labels as stored (cut to 16 characters) and the step each adds.
CRITICALITY_STEP = {
    "1 - most critica": 1,
    "2 - somewhat cri": 2,
    "3 - less critica": 3,
    "4 - not critical": 4,
}

# Rank given to anything outside the two tables above.
UNRANKED = "29"

# Full criticality values and their short labels.
CRITICALITY_LABELS = {
    "1 - most critical": "Critical",
    "2 - somewhat critical": "High",
    "3 - less critical": "Standard",
    "4 - not critical": "Low",
}

# Parts of the tier offering names: scope, tier word, support hours.
TIER_SCOPES = ("EU", "NA", "APAC", "CORE")
TIER_WORDS = ("Bronze", "Silver", "Gold", "Platinum")
TIER_HOURS = ("24/7", "12/5")
TIER_NAME_FORMAT = "[RESERVED - DO NOT USE] AppSvc_Tier_{scope}_{word}_{hours}_StdOps"
NO_TIER = "--"


@dataclass(frozen=True)
class CurationRules:
    """Business vocabulary of the asset curation."""

    divisions: tuple[str, ...] = ("Division North", "div-0a1b2c3d4e5f60718293a4b5c6d7e8f9")
    team: str = "StdOps"
    retired_status: str = "7"
    application_class: str = "cmdb_ci_appl"
    # An offering passes when its name contains an always-passing family
    # marker, or a conditional family marker without the reserved marker.
    always_families: tuple[str, ...] = ("SADM",)
    conditional_families: tuple[str, ...] = ("LNX7",)
    reserved_marker: str = "[RESERVED - DO NOT USE]"
    tier_pattern: str = "%AppSvc_Tier%"
    environment_base: dict = field(default_factory=lambda: dict(ENVIRONMENT_BASE))
    criticality_step: dict = field(default_factory=lambda: dict(CRITICALITY_STEP))

    def tier_map(self) -> dict[str, str]:
        return tier_map()


def tier_map(scopes=TIER_SCOPES, words=TIER_WORDS, hours=TIER_HOURS) -> dict[str, str]:
    """Exact tier offering name -> tier word, generated from its three parts."""
    return {
        TIER_NAME_FORMAT.format(scope=s, word=w, hours=h): w
        for s, w, h in product(scopes, words, hours)
    }


def _literal_map(mapping: dict) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def criticality_rank(environment: Column, criticality: Column, rules: CurationRules = CurationRules()) -> Column:
    """Two-digit rank `01`-`16` from exact environment and criticality text, else `29`."""
    base = F.try_element_at(_literal_map(rules.environment_base), environment)
    step = F.try_element_at(_literal_map(rules.criticality_step), criticality)
    return F.coalesce(F.lpad((base + step).cast("string"), 2, "0"), F.lit(UNRANKED))


def service_tier(name: Column, mapping: dict | None = None) -> Column:
    """Tier word of an exact tier offering name, `--` for any other name."""
    table = mapping if mapping is not None else tier_map()
    return F.coalesce(F.try_element_at(_literal_map(table), name), F.lit(NO_TIER))


def criticality_label(value: Column, labels: dict | None = None) -> Column:
    """Short label for a full criticality value; other values pass through."""
    table = labels if labels is not None else CRITICALITY_LABELS
    return F.coalesce(F.try_element_at(_literal_map(table), value), value)


def offering_passes(name: Column, rules: CurationRules = CurationRules()) -> Column:
    """Offering rule: an always-passing family, or a conditional family that is not reserved."""
    always = F.lit(False)
    for marker in rules.always_families:
        always = always | name.contains(marker)
    conditional = F.lit(False)
    for marker in rules.conditional_families:
        conditional = conditional | name.contains(marker)
    return always | (conditional & ~name.contains(rules.reserved_marker))


def in_scope(items_division: Column, team: Column, status: Column, class_name: Column,
             rules: CurationRules = CurationRules()) -> Column:
    """Curation scope; a NULL in any of the four columns leaves the item out."""
    return (
        items_division.isin(*rules.divisions)
        & (team == F.lit(rules.team))
        & (status != F.lit(rules.retired_status))
        & (class_name != F.lit(rules.application_class))
    )


def service_level(name: Column, mapping: dict[str, str]) -> Column:
    """Service level of an offering name from an exact mapping; other names pass through unchanged."""
    return F.coalesce(F.try_element_at(_literal_map(mapping), name), name) if mapping else name
