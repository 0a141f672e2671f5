"""The repair and strict load profiles. Both populate the same tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from spokehouse.model.staging import CURRENT_LAYOUT, LEGACY_LAYOUT, CsvLayout
from spokehouse.model.star import DIGIT_LIMITS, KEY_DIGIT_LIMITS
from spokehouse.operators.cleaning import (
    Validator,
    screen_strictly,
    screen_with_repairs,
)
from spokehouse.operators.merge import UpdateCondition, always, if_changed, never


@dataclass(frozen=True)
class LoadProfile:
    """Load configuration: the source CSV layout, the validator and the update conditions for existing rows.

    ``digit_limits`` applies to numeric trip columns, and ``key_digit_limits`` to generated surrogate keys.
    """

    layout: CsvLayout
    screen: Validator
    replace_trips: UpdateCondition
    replace_minutes: UpdateCondition
    update_models: bool
    digit_limits: Mapping[str, int] = field(default_factory=DIGIT_LIMITS.copy)
    key_digit_limits: Mapping[str, int] = field(default_factory=KEY_DIGIT_LIMITS.copy)


# Repairs records where possible, and updates an existing row only if a value differs.
REPAIR_PROFILE = LoadProfile(
    CURRENT_LAYOUT, screen_with_repairs, if_changed, never, update_models=True
)

# Reads ten-column files, drops incomplete records and always overwrites matching rows.
STRICT_PROFILE = LoadProfile(
    LEGACY_LAYOUT, screen_strictly, always, always, update_models=False
)

PROFILES = {"repair": REPAIR_PROFILE, "strict": STRICT_PROFILE}
