"""Specification and schemas for an SCD Type 2 dimension and its governance ledgers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROPOSED = "PROPOSED"
APPROVED = "APPROVED"
ROLLED_BACK = "ROLLED_BACK"

INSERT = "INSERT"
EXPIRE_AND_INSERT = "EXPIRE+INSERT"
NO_CHANGE = "NOCHANGE"
ROLLBACK = "ROLLBACK"
APPROVE = "APPROVE"

HEADER_SCHEMA = (
    "entity_name string, run_id string, proposed_at timestamp_ntz, approved_at timestamp_ntz, "
    "approved_by string, status string, reason string"
)
CHECK_SCHEMA = (
    "dq_id bigint, run_id string, rule_name string, passed boolean, fail_count bigint, "
    "sample string, checked_at timestamp_ntz"
)


@dataclass(frozen=True)
class DimensionSpec:
    """Defines an entity's business key, tracked string attributes and surrogate key.

    If ``trimmed`` is set, leading and trailing spaces are removed from attributes, and nulls hash
    like empty strings. Otherwise attributes are stored and hashed as is. Never mix the two modes
    in one table.
    """

    entity: str
    key: str
    attributes: tuple[str, ...]
    surrogate_key: str
    key_type: str = "bigint"
    trimmed: bool = True

    @property
    def old_key(self) -> str:
        """The change ledger column holding the expired version's surrogate key."""
        return f"old_{self.surrogate_key}"

    @property
    def new_key(self) -> str:
        """The change ledger column holding the inserted version's surrogate key."""
        return f"new_{self.surrogate_key}"

    @property
    def recency(self) -> Column:
        """The sort key for a business key's versions; the highest value is the latest version."""
        return F.struct("effective_from", self.surrogate_key)

    @property
    def _record_schema(self) -> str:
        attributes = ", ".join(f"{name} string" for name in self.attributes)
        return f"{self.key} {self.key_type}, {attributes}"

    @property
    def staging_schema(self) -> str:
        """The DDL schema of staged feed rows."""
        return f"{self._record_schema}, ingested_at timestamp_ntz, run_id string"

    @property
    def dimension_schema(self) -> str:
        """The DDL schema of the dimension table."""
        return (
            f"{self.surrogate_key} bigint, {self._record_schema}, "
            "hashdiff string, effective_from timestamp_ntz, effective_to timestamp_ntz, "
            "is_current boolean, version_number int, created_at timestamp_ntz, created_by string, "
            "approved_at timestamp_ntz, approved_by string, approval_status string, "
            "change_reason string, source_run_id string"
        )

    @property
    def change_schema(self) -> str:
        """The DDL schema of the change ledger."""
        return (
            f"audit_id bigint, run_id string, action_type string, {self.key} {self.key_type}, "
            f"{self.old_key} bigint, {self.new_key} bigint, changed_at timestamp_ntz, "
            "changed_by string, details string"
        )

    def own_headers(self, headers: DataFrame) -> DataFrame:
        """Return this entity's version headers, one per applied run."""
        return headers.filter(F.col("entity_name") == self.entity)
