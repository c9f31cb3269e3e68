"""Description of one replicated collection: its key, typed columns and wide extractions."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Extraction:
    """One wide-view column read from a detail value.

    ``path`` is a dot-separated list of member names, read exactly. ``kind`` is ``text``
    (the member's text, see ``functions.json_values.member_text``) or ``time`` (integer
    epoch milliseconds shown as local date-time text to the second).
    """

    column: str
    path: str
    kind: str = "text"


@dataclass(frozen=True)
class CollectionSpec:
    """The layout of a document collection and how it maps onto the two tables.

    Text, date, version and flag columns are the typed main-table columns; ``source`` is
    the document member each is read from. Every top-level member that is neither one of
    those nor in ``ignored`` nor the key member is a dynamic field and becomes a detail row.
    """

    # no name selects every database and collection that is named by text
    db: str | None = "test"
    coll: str | None = "collection"
    key_member: str = "_id"
    key_field: str = "$oid"
    # (column, document member) pairs
    text_columns: tuple[tuple[str, str], ...] = (
        ("_class", "_class"),
        ("corpId", "corpId"),
        ("_delete", "delete"),
        ("empId", "empId"),
        ("operate", "operate"),
        ("operateType", "operateType"),
    )
    date_columns: tuple[tuple[str, str], ...] = (
        ("effectDate", "effectDate_$date"),
        ("gmtCreate", "gmtCreate_$date"),
        ("gmtModified", "gmtModified_$date"),
        ("invalidDate", "invalidDate_$date"),
    )
    # a layout may do without these two
    version_column: tuple[str, str] | None = ("effectVersion", "effectVersion")
    flag_column: tuple[str, str] | None = ("syncDingTalk", "syncDingTalk")
    # known members that are neither projected nor dynamic
    ignored: tuple[str, ...] = ("_id_$oid",)
    # local time of all dates: minutes ahead of UTC, or the name of a region with its own rules
    zone: int | str = 480
    upsert_ops: tuple[str, ...] = ("insert", "update")
    delete_ops: tuple[str, ...] = ("delete",)
    # whether a key member that is plain text counts as the key itself
    plain_keys: bool = False
    # whether an upsert must carry every projected member; if not, a missing one gives NULL
    require_members: bool = True
    extractions: tuple[Extraction, ...] = (
        Extraction("employeeStatus", "employeeStatus", "text"),
        Extraction("employeeType", "employeeType", "text"),
        Extraction("onBoardingDate", "onBoardingDate.$date", "time"),
        Extraction("probationDate", "probationDate.$date", "time"),
        Extraction("department", "department", "text"),
        Extraction("mainDepartment", "mainDepartment", "text"),
    )

    @property
    def members(self) -> list[tuple[str, str]]:
        """(column, document member) of every typed column."""
        return [*self.text_columns, *self.date_columns, *filter(None, (self.version_column, self.flag_column))]

    @property
    def projected_members(self) -> list[str]:
        """Document members that every upsert must carry (JSON null counts as present)."""
        return [member for _, member in self.members]

    @property
    def known_members(self) -> list[str]:
        """Top-level members that are not dynamic fields."""
        return [self.key_member, *self.ignored, *self.projected_members]

    @property
    def main_columns(self) -> list[str]:
        """Main-table columns in table order, without ``refKey``."""
        order = ["_class", "corpId", "_delete", "effectDate", "effectVersion", "empId",
                 "gmtCreate", "gmtModified", "invalidDate", "operate", "operateType",
                 "syncDingTalk"]
        declared = [c for c, _ in self.members]
        ordered = [c for c in order if c in declared]
        ordered += [c for c in declared if c not in ordered]
        return ["oid", *ordered]

    def in_zone(self, zone: int | str) -> "CollectionSpec":
        """A copy that shows all dates in another zone."""
        return replace(self, zone=zone)

    def with_ops(self, upsert_ops: tuple[str, ...]) -> "CollectionSpec":
        """A copy that accepts other operation names as upserts (such as ``replace``)."""
        return CollectionSpec(**{**self.__dict__, "upsert_ops": tuple(upsert_ops)})

    def with_extractions(self, extractions) -> "CollectionSpec":
        return CollectionSpec(**{**self.__dict__, "extractions": tuple(extractions)})


DEFAULT_SPEC = CollectionSpec()

#: A narrow layout for staff directories: who, which company and since when. All other members,
#: but for the ignored ones, are dynamic fields.
DIRECTORY_SPEC = CollectionSpec(
    text_columns=(("employee", "empId"), ("company", "corpId")),
    date_columns=(("created", "gmtCreate_$date"),),
    version_column=None, flag_column=None,
    ignored=("_id_$oid", "_class", "delete"),
    extractions=(Extraction("city", "address.city", "text"), Extraction("main_department", "mainDepartment", "text"),
                 Extraction("employee_type", "employeeType", "text")),
)

# Reject reasons, in the order in which they are tested.
MALFORMED_ENVELOPE = "malformed_envelope"
UNSUPPORTED_OPERATION = "unsupported_operation"
BAD_DOCUMENT = "bad_document"
MISSING_KEY = "missing_key"
MISSING_FIELD = "missing_field"
#: Only where every collection is selected: the message does not say which it belongs to.
MISSING_NAMESPACE = "missing_namespace"
REASONS = (MALFORMED_ENVELOPE, UNSUPPORTED_OPERATION, BAD_DOCUMENT, MISSING_KEY, MISSING_FIELD)

