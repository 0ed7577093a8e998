"""Default job arguments. They match the sample data; deployments should pass their own."""

from datetime import UTC, datetime

# The timestamp that reports treat as "now".
AS_OF = datetime(2024, 3, 11, tzinfo=UTC)

# Models train on data before this timestamp and predict on data at or after it.
TRAINING_CUTOFF = datetime(2024, 3, 4, tzinfo=UTC)

# The dummy API key used in the sample request logs.
SAMPLE_API_KEY = "fake.key+42"
