"""Default parameters of the market model.

Every operator takes them as keyword arguments, so a deployment can change them.
"""

# Length of one pricing interval (a "tick"), in seconds.
TICK_SECONDS = 600

# Geohash precision of the market grid (6 characters, about 0.0055 x 0.011 degrees).
PRECISION = 6

# Surge multiplier is clamped to [SURGE_LO, SURGE_HI]; a cell with demand and no
# drivers is priced at SURGE_HI.
SURGE_LO = 1.0
SURGE_HI = 10.0

# Congestion bands on the mean speed in km/h: below SPEED_LOW is HIGH congestion,
# SPEED_LOW..SPEED_HIGH (both inclusive) is MODERATE, above SPEED_HIGH is LOW.
SPEED_LOW = 20.0
SPEED_HIGH = 25.0

# Route estimation step sizes in degrees (latitude, longitude).
STEP_LAT = 0.0054
STEP_LON = 0.011

# Trips whose estimated route needs more steps than this are quarantined.
MAX_STEPS = 10_000

# Driver-ping feed messages hold at most this many entries.
MAX_PINGS_PER_MESSAGE = 1500

# Separator between fields of a feed message.
FEED_DELIMITER = ";;;;"

# Streaming lateness: rows older than (latest event time - LATENESS) are dropped.
LATENESS = "7 days"
