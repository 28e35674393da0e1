"""Table specs: how each scraped table becomes a curated table.

A spec names the source columns that pass through, the JSON keys that are
flattened (with their output column and type), where the year comes from,
which text is tagged with a region, and the output column order.  The four
procurement tables ship as ready specs; other tables can be curated by
writing a new spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class JsonField:
    key: str
    column: str
    type: str | None = None  # None/'string' verbatim, 'double' amount, 'int' count


@dataclass(frozen=True)
class TableSpec:
    """How one scraped table is curated.

    ``year_from`` is one of ``('column', name)``, ``('json', key)`` or
    ``('date', column)``; the spec picks one rule, with no per-row fallback.
    ``state_from`` is ``('column', name)`` or ``('json', (key, ...))``.
    ``columns`` is the curated column order (``year_partition`` is added last).
    """

    name: str
    columns: tuple[str, ...]
    year_from: tuple[str, str]
    state_from: tuple[str, object]
    json_fields: tuple[JsonField, ...] = ()
    json_col: str = "details_json"
    parsed_dates: tuple[str, ...] = ()
    primary_key: str = "internal_id"
    sentinels: tuple[str, ...] = ("test_id_1",)
    strip_year_offset: bool = True
    quarterly: bool = False
    scraped_at: str = "scraped_at"
    source_db: str = ""
    source_columns: tuple[str, ...] = field(default=())

    def __post_init__(self):
        if self.quarterly and self.year_from[0] == "column":
            raise ValueError(f"{self.name}: a year-only table cannot be labelled by quarter")

    @property
    def json_keys(self) -> tuple[str, ...]:
        return tuple(f.key for f in self.json_fields)

    @property
    def output_columns(self) -> tuple[str, ...]:
        return self.columns + ("year_partition",)


# Award detail JSON keys, their curated columns and types, in column order.
AOC_DETAIL_FIELDS = (
    JsonField("Tender Type", "tender_type"),
    JsonField("Contract Date", "contract_date"),
    JsonField("Contract Value", "contract_value", "double"),
    JsonField("Published Date", "published_date"),
    JsonField("Tender Document", "tender_document_url"),
    JsonField("Tender Ref. No.", "tender_ref_no"),
    JsonField("Organisation Name", "organisation_name"),
    JsonField("Tender Description", "tender_description"),
    JsonField("Number of bids received", "num_bids_received", "int"),
    JsonField("Name of the selected bidder(s)", "selected_bidders"),
    JsonField("Address of the selected bidder(s)", "selected_bidder_address"),
    JsonField("Date of Completion/Completion Period in Days", "completion_period_days", "int"),
)

# Tender detail JSON keys, their curated columns and types, in column order.
TENDER_DETAIL_FIELDS = (
    JsonField("Tender Reference Number", "tender_reference_number"),
    JsonField("Tender Title", "tender_title"),
    JsonField("Organisation Name", "organisation_name"),
    JsonField("Organisation Type", "organisation_type"),
    JsonField("Tender Category", "tender_category"),
    JsonField("Tender Type", "tender_type"),
    JsonField("Product Category", "product_category"),
    JsonField("Product Sub-Category", "product_sub_category"),
    JsonField("ePublished Date", "epublished_date"),
    JsonField("Bid Opening Date", "bid_opening_date"),
    JsonField("Bid Submission Start Date", "bid_submission_start_date"),
    JsonField("Bid Submission End Date", "bid_submission_end_date"),
    JsonField("Document Download Start Date", "doc_download_start_date"),
    JsonField("Document Download End Date", "doc_download_end_date"),
    JsonField("EMD", "emd_amount", "double"),
    JsonField("Tender Fee", "tender_fee_amount", "double"),
    JsonField("Location", "location"),
    JsonField("Address", "address"),
    JsonField("Name", "contact_officer_name"),
    JsonField("Work Description", "work_description"),
    JsonField("Tender Document", "tender_document_url"),
)

AOC_TENDERS = TableSpec(
    name="aoc_tenders",
    columns=(
        "internal_id", "portal_type", "year", "sl_no", "aoc_date", "closing_date", "title",
        "ref_no", "tender_id", "org_name", "state", "detail_url", "partition_id",
    ),
    year_from=("column", "year"),
    state_from=("column", "org_name"),
    source_db="awards",
)

AOC_DETAILS = TableSpec(
    name="aoc_details",
    columns=(
        "internal_id", "tender_id", "scraped_at", "scraped_at_parsed", "year", "state",
        *[f.column for f in AOC_DETAIL_FIELDS], "raw_json",
    ),
    year_from=("json", "Published Date"),
    state_from=("json", ("Organisation Name",)),
    json_fields=AOC_DETAIL_FIELDS,
    strip_year_offset=False,
    source_db="awards",
)

TENDERS = TableSpec(
    name="tenders",
    columns=(
        "internal_id", "tender_id", "detail_url", "status", "organisation_name", "title",
        "reference_number", "portal_type", "serial_number",
        "e_published_date", "e_published_date_parsed",
        "bid_submission_closing_date", "bid_submission_closing_date_parsed",
        "tender_opening_date", "tender_opening_date_parsed",
        "corrigendum_url", "scraped_at", "year", "state", "partition_id",
    ),
    year_from=("date", "e_published_date"),
    state_from=("column", "organisation_name"),
    parsed_dates=("e_published_date", "bid_submission_closing_date", "tender_opening_date"),
    source_db="tenders",
)

TENDER_DETAILS = TableSpec(
    name="tender_details",
    columns=(
        "internal_id", "tender_id", "scraped_at", "scraped_at_parsed", "year", "state",
        *[f.column for f in TENDER_DETAIL_FIELDS], "raw_json",
    ),
    year_from=("json", "ePublished Date"),
    state_from=("json", ("Organisation Name", "Location")),
    json_fields=TENDER_DETAIL_FIELDS,
    strip_year_offset=False,
    source_db="tenders",
)

SPECS = {s.name: s for s in (AOC_TENDERS, AOC_DETAILS, TENDERS, TENDER_DETAILS)}
TABLE_NAMES = tuple(SPECS)
DETAIL_TABLES = ("aoc_details", "tender_details")
