"""Stored page fields: no page body is parsed twice for the same fields.

The table holds the fields that a body gave, under a hash of the body and the version of the profile
that read it. A page that comes back unchanged in a later crawl, or in another job, finds its fields
there; a changed page and a changed profile don't, and are parsed. Nothing is ever updated in place.
"""

from __future__ import annotations

import hashlib
import inspect
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators import html
from vitrina.operators.profiles import field_registry
from vitrina.session import empty_table, job_dir, stage

STORED = f"body binary, fields {html.FIELDS_TYPE.simpleString()}, profile string"
# Pages to parse whose ids (8 bytes each) all tasks get; with more, tasks parse the runs and roles concerned.
MOST_IDS = 2_000_000
# Pages go to Python a few megabytes at a time: a worker holds the bodies of one batch and all their fields.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

_extract = html.field_extractor(field_registry())


def profile_versions() -> dict[str, str]:
    """A name for each profile that changes with its fields and with the code that reads them."""
    code = inspect.getsource(html)
    return {
        key: f"{key.replace(':', '-')}-{hashlib.sha256(repr((fields, code)).encode()).hexdigest()[:12]}"
        for key, fields in field_registry().items()
    }


class PageStore:
    """Fields of captured pages, from the stored table or, once, from the pages themselves.

    ``captured`` holds captures with their ``html``, ``shop`` and ``role``; rows that share a
    ``capture_id`` are copies. ``path`` is a folder that all executors share.
    """

    def __init__(self, captured: DataFrame, path: str | None = None, versions: dict[str, str] | None = None) -> None:
        self.captured, self.spark = captured, captured.sparkSession
        self.path = path or job_dir(self.spark, "page_fields")
        names = [F.lit(text) for pair in (versions or profile_versions()).items() for text in pair]
        self.profile = F.try_element_at(F.create_map(*names), F.concat_ws(":", "shop", "role"))

    @cached_property
    def bodies(self) -> DataFrame:
        """The hash of every captured body; the bodies themselves stay where they are read."""
        hashed = self.captured.where("html is not null").select("capture_id", F.unhex(F.md5("html")).alias("body"))
        return stage(hashed.dropDuplicates(["capture_id"]))

    def stored(self) -> DataFrame:
        """The table as it stands: empty before the first page."""
        try:
            return self.spark.read.schema(STORED).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return empty_table(self.spark, STORED)

    def _named(self, pages: DataFrame) -> DataFrame:
        """``pages`` with the two parts of their key in the table, null where a page gives no fields."""
        return pages.withColumn("profile", self.profile).join(self.bodies, "capture_id", "left")

    def missing(self, named: DataFrame) -> DataFrame:
        """One capture for each key that the table lacks."""
        keys = ["body", "profile"]
        wanted = named.where("body is not null and profile is not null")
        one = wanted.groupBy(*keys).agg(F.min(F.struct("capture_id", "run_id", "shop", "role")).alias("page"))
        return one.join(self.stored().select(*keys), keys, "left_anti").select(*keys, "page.*")

    def fill(self, named: DataFrame) -> int:
        """Parse the pages that the table lacks, right where they are read; return their number."""
        missing = stage(self.missing(named))
        count = missing.count()
        if count:
            place = ["capture_id"] if count <= MOST_IDS else ["run_id", "shop", "role"]
            due = self.captured.join(F.broadcast(missing.select(*place).distinct()), place, "left_semi")
            parsed = due.select("capture_id", _extract(F.concat_ws(":", "shop", "role"), F.col("html")).alias("fields"))
            new = parsed.join(missing.select("capture_id", "body", "profile"), "capture_id").select("body", "fields", "profile")
            # Files of a useful size for each profile, however its pages lie in the captures.
            before = self.spark.conf.get(BATCH_SETTING)
            self.spark.conf.set(BATCH_SETTING, BATCH_BYTES)
            try:
                new.hint("rebalance", "profile").write.mode("append").partitionBy("profile").parquet(self.path)
            finally:
                self.spark.conf.set(BATCH_SETTING, before)
        return count

    def with_fields(self, pages: DataFrame) -> DataFrame:
        """Add ``fields`` to ``pages`` (``capture_id``, ``run_id``, ``shop``, ``role`` and others).

        A page without a body, or of a shop without a profile, has no fields.
        """
        named = stage(self._named(pages))
        self.fill(named)
        # Two jobs that parse the same page at the same time both store its fields.
        fields = self.stored().dropDuplicates(["body", "profile"])
        found = named.join(fields, ["body", "profile"], "left").drop("body", "profile")
        return found.withColumn("fields", F.coalesce("fields", F.create_map().cast(html.FIELDS_TYPE)))
