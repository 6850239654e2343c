"""Default parameters that determine job results. Callers can override most of them."""

from tidewheel.functions.time import MILLISECOND, SECOND

# Tumbling window size.
WINDOW_US = 4 * SECOND
# Initial value of a seeded sum.
SUM_SEED = 10
# Trigger condition: a matching record causes its key's history to be emitted.
FIRE_CONDITION = "v > 50"
# How far event time must advance before a source emits its next watermark.
WATERMARK_INTERVAL_US = 2_500 * MILLISECOND
# Initial multiplier, used before any update.
START_MULTIPLIER = 2
# Sentinel result that marks an update in the score output, whether or not it was accepted.
UPDATE_MARKER = 999
