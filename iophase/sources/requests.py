"""Four-pattern lookup requests as users typed them.

``pattern_ids`` is split on ',' and blanks around each part are removed. The
status is the first that applies: ``missing`` (null, empty or blank),
``not_a_number`` (a part is not ASCII digits), ``wrong_count`` (not four parts),
``repeated_id`` (an id twice by value) or ``ok``. Valid requests get the
canonical combination key, so ids typed in any order share one key. Ids may have
any number of digits; leading zeros do not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_requests(requests: DataFrame) -> DataFrame:
    """``request_id, status, combo_key`` per distinct request id."""
    raw = F.col("pattern_ids")
    parts = F.transform(F.split(F.coalesce(raw, F.lit("")), ",", -1),
                        lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    # Without leading zeros, numeric order is order by length, then by text.
    numbers = F.transform(parts, lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    ordered = F.array_sort(F.transform("_ids", lambda p: F.struct(F.length(p), p.alias("id"))))
    status = (F.when(raw.isNull() | (F.trim(F.regexp_replace(raw, r"\s", "")) == ""), "missing")
              .when(~F.forall(parts, lambda p: p.rlike(r"^[0-9]+\z")), "not_a_number")
              .when(F.size(parts) != 4, "wrong_count")
              .when(F.size(F.array_distinct(numbers)) != 4, "repeated_id")
              .otherwise("ok"))
    return (requests.dropDuplicates(["request_id"])
            .select("request_id", status.alias("status"), numbers.alias("_ids"))
            .select("request_id", "status",
                    F.when(F.col("status") == "ok", F.array_join(ordered["id"], "p"))
                    .alias("combo_key")))


def valid_requests(requests: DataFrame) -> DataFrame:
    return parse_requests(requests).where(F.col("status") == "ok").select("request_id", "combo_key")
