"""SQL expressions for football measures and reporting ratios."""

MAX_MINUTE = 130
SLOT_MINUTES = 15
LAST_SLOT = 6


def minute_to_slot(minute: str) -> str:
    """Bucket a match minute into a 15-minute slot from 0 to 6. Slot 6 covers minute 90 and later."""
    return f"CAST(IF({minute} >= {LAST_SLOT * SLOT_MINUTES}, {LAST_SLOT}, {minute} DIV {SLOT_MINUTES}) AS INT)"


def slot_label(slot: str) -> str:
    """Format a slot as its minute range, such as ``15-29``."""
    start_minute = f"{slot} * {SLOT_MINUTES}"
    return f"""CASE
        WHEN {slot} IS NULL THEN 'unknown'
        WHEN {slot} = {LAST_SLOT} THEN concat({start_minute}, '+')
        ELSE concat({start_minute}, '-', {start_minute} + {SLOT_MINUTES - 1})
    END"""


def match_points(goals_for: str, goals_against: str) -> str:
    """Return 3 points for a win, 1 for a draw and 0 otherwise."""
    return f"CASE WHEN {goals_for} > {goals_against} THEN 3 WHEN {goals_for} = {goals_against} THEN 1 ELSE 0 END"


def per_90(measure: str, minutes: str = "minutes") -> str:
    """Return the measure per 90 minutes as a double, or 0 if ``minutes`` is 0."""
    return f"IF({minutes} = 0, 0D, ({measure}) * 90D / {minutes})"


def percent(numerator: str, denominator: str) -> str:
    """Return the ratio as an unrounded percentage."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def rounded_ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Return the ratio as a decimal rounded half up, or null if the denominator is 0.

    Uses decimal division because floating-point error can round a tie in the wrong direction.
    """
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(24, 2)), CAST({denominator} AS DECIMAL(19, 0)))"
    return f"CAST({quotient} AS DECIMAL({precision}, {scale}))"
