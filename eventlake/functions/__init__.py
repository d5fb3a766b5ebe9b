"""Built-in column expressions for raw events: JSON fields, event time, encoding."""

from eventlake.functions.json_fields import (
    as_text,
    declared_type_admits,
    family,
    family_of,
    field,
    is_object,
    member,
    parse,
    type_name,
    typed,
)
from eventlake.functions.times import (
    date_label,
    folder_path,
    hour_label,
    iso_format,
    iso_instant,
    utc_date,
    utc_hour,
)

__all__ = [
    "as_text",
    "date_label",
    "declared_type_admits",
    "family",
    "family_of",
    "field",
    "folder_path",
    "hour_label",
    "is_object",
    "iso_format",
    "iso_instant",
    "member",
    "parse",
    "type_name",
    "typed",
    "utc_date",
    "utc_hour",
]
