"""Mask an API key in diagnostic text."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import ColumnLike, as_column

MASK = "***"
SAMPLE_BYTES = 2000


class SecretMasker:
    """Column expressions that mask every literal occurrence of a secret. An empty secret is a no-op.

    The secret is passed as data in a scalar subquery. As a literal it would appear in query
    plans, and so leak into event logs and error messages.
    """

    def __init__(self, spark: SparkSession, secret: str):
        self._secret = spark.createDataFrame(pa.table({"secret": [secret]})).scalar()

    def mask(self, text: ColumnLike) -> Column:
        return F.replace(text, self._secret, F.lit(MASK))

    def occurrences(self, text: ColumnLike) -> Column:
        removed_bytes = F.octet_length(text) - F.octet_length(
            F.replace(text, self._secret)
        )
        return F.coalesce(
            F.try_divide(removed_bytes, F.octet_length(self._secret)).cast("int"),
            F.lit(0),
        )

    def sample(self, body: ColumnLike) -> Column:
        """Return a masked prefix of the body as valid UTF-8 for diagnostics; null for an empty body.

        Masking runs before truncation, which could otherwise leave part of the secret exposed.
        """
        masked = self.mask(as_column(body).cast("string")).cast("binary")
        prefix = F.substring(masked, 1, SAMPLE_BYTES).cast("string")
        return F.when(F.octet_length(body) > 0, F.make_valid_utf8(prefix))
