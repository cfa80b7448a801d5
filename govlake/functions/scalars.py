"""Column expressions shared by the jobs: JSON documents, ids, rights, dates.

All of them are built-in Spark expressions (variant access, higher-order
functions, regex), so they run inside whole-stage code generation or, for the
lambda-based ones, at least inside the JVM; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_document(text: ColumnOrName) -> Column:
    """Parse JSON text into a variant; text that is not valid JSON gives null."""
    return F.try_parse_json(_col(text))


def json_string(v: ColumnOrName, path: str) -> Column:
    """The value at ``path`` as a string; null when absent, JSON null or not convertible."""
    return F.try_variant_get(_col(v), path, "string")


def json_array(v: ColumnOrName, path: str = "$") -> Column:
    """The array at ``path`` as ``array<variant>``; null when absent or not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def json_members(v: ColumnOrName, path: str = "$") -> Column:
    """The object at ``path`` as ``map<string,variant>``; null when it is not an object."""
    return F.try_variant_get(_col(v), path, "map<string,variant>")


def is_json_string(v: Column) -> Column:
    """True when the variant holds a JSON string (not a number, boolean, null or container)."""
    return F.schema_of_variant(v) == F.lit("STRING")


def string_members(members: ColumnOrName) -> Column:
    """Keep only the string-valued members of a ``map<string,variant>``, as strings.

    The test is per value: ``"1"`` stays while ``1``, ``true``, ``null``, arrays
    and objects are left out.
    """
    kept = F.map_filter(_col(members), lambda k, v: is_json_string(v))
    return F.transform_values(kept, lambda k, v: F.try_variant_get(v, "$", "string"))


def member_or_empty(members: ColumnOrName, key: str) -> Column:
    """A member's string value; ``''`` when the member is absent, null when it is JSON null."""
    m = _col(members)
    return (F.when(F.map_contains_key(m, F.lit(key)),
                   F.try_variant_get(F.try_element_at(m, F.lit(key)), "$", "string"))
            .otherwise(F.lit("")))


def access_right(members: ColumnOrName) -> Column:
    """The value of the member whose name contains ``UserAccessRight``.

    Principals carry the right under a key that depends on the object type
    (``groupUserAccessRight``, ``reportUserAccessRight``, ...). When several
    keys match, the smallest name wins, which keeps the choice deterministic.
    """
    m = _col(members)
    key = F.array_min(F.filter(F.map_keys(m), lambda k: k.contains("UserAccessRight")))
    return F.when(key.isNotNull(),
                  F.try_variant_get(F.try_element_at(m, key), "$", "string"))


def object_id(v: ColumnOrName) -> Column:
    """An object's id: its ``id`` member when that is a non-empty string, else ``objectId``."""
    obj = _col(v)
    id_value = F.try_variant_get(obj, "$.id", "variant")
    id_text = F.try_variant_get(obj, "$.id", "string")
    use_id = id_value.isNotNull() & is_json_string(id_value) & (id_text != F.lit(""))
    return F.when(use_id, id_text).otherwise(F.try_variant_get(obj, "$.objectId", "string"))


def object_type(collection: ColumnOrName) -> Column:
    """Singular object type of a collection name: all trailing ``s`` removed."""
    return F.regexp_replace(_col(collection), "s+$", "")


def utc_instant(text: ColumnOrName) -> Column:
    """Read ISO-8601 text (``...Z``, optional fractional seconds) as a timestamp; bad text gives null.

    Requires the session time zone to be UTC (see ``govlake.session``).
    """
    return F.try_to_timestamp(_col(text))


def user_key(user: ColumnOrName) -> Column:
    """Case-insensitive user identity: the lower-cased principal name."""
    return F.lower(_col(user))


def subscription_suffix(subscription_id: ColumnOrName) -> Column:
    """Text after the last ``-`` of a subscription id."""
    return F.substring_index(_col(subscription_id), "-", -1)


def day_key(day: ColumnOrName) -> Column:
    """Day key used in landed file names (``ddMMyyyy``)."""
    return F.date_format(_col(day), "ddMMyyyy")


def parse_day_key(text: ColumnOrName) -> Column:
    """Inverse of ``day_key``; malformed keys give null."""
    return F.try_to_date(_col(text), "ddMMyyyy")


def sorted_entries(m: ColumnOrName) -> Column:
    """A map as a sorted array of entries, so that it can be grouped or compared."""
    return F.array_sort(F.map_entries(_col(m)))
