"""Primary and foreign key constraints, stored as table properties and validated against the data."""

import itertools
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from lossbook.sources.catalog import Namespace
from lossbook.sources.constraints import Constraints, KeyRule


@dataclass(frozen=True)
class KeyConstraint:
    """A named single-column key. A foreign key has a ``parent`` table; ``parent_column`` defaults to ``column``."""

    name: str
    column: str
    parent: str | None = None
    parent_column: str | None = None

    def properties(self, prefix: str) -> dict[str, str]:
        """Serialize the constraint to table properties under ``prefix``."""
        return {
            f"{prefix}.{field_name}": value
            for field_name, value in asdict(self).items()
            if value
        }


def primary_key(properties: Mapping[str, str]) -> KeyConstraint | None:
    """Return the primary key declared in a table's properties, if any."""
    return _keys(properties, "primary_key").get("primary_key")


def get_foreign_keys(properties: Mapping[str, str]) -> list[KeyConstraint]:
    """Return the foreign keys declared in a table's properties."""
    return list(_keys(properties, "foreign_key").values())


def declare_foreign_key(namespace: Namespace, table: str, key: KeyConstraint) -> None:
    """Add a foreign key to a table's properties, replacing any existing one with the same name."""
    existing_keys = _keys(namespace.properties(table), "foreign_key")
    prefixes = itertools.chain(
        ["foreign_key"], (f"foreign_key_{number}" for number in itertools.count(2))
    )
    prefix = next(
        prefix for prefix in prefixes if existing_keys.get(prefix, key).name == key.name
    )
    namespace.set_properties(
        table, {f"{prefix}.parent_column": key.column, **key.properties(prefix)}
    )


def enforce_keys(namespace: Namespace, table: str, foreign: bool = True) -> None:
    """Enforce a table's stored keys, so that violations fail later writes instead of only failing certification."""
    properties = namespace.properties(table)
    primary_keys = [key for key in [primary_key(properties)] if key]
    rules = [
        KeyRule(**asdict(key))
        for key in (
            primary_keys + get_foreign_keys(properties) if foreign else primary_keys
        )
    ]
    namespace.constrain(
        table, Constraints(not_null=[key.column for key in primary_keys], keys=rules)
    )


def _keys(properties: Mapping[str, str], key_type: str) -> dict[str, KeyConstraint]:
    fields_by_prefix = {}
    for name, value in sorted(properties.items()):
        prefix, _, field_name = name.partition(".")
        if prefix.startswith(key_type) and field_name in KeyConstraint.__annotations__:
            fields_by_prefix.setdefault(prefix, {})[field_name] = value
    return {
        prefix: KeyConstraint(**fields) for prefix, fields in fields_by_prefix.items()
    }
