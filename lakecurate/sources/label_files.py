"""Which files of a label's folder hold its rows.

A finished write leaves a small record beside its files that names them, with
their rows, sizes, SHA-256 and footers, and a digest of the label's content.  Readers go by the records: files of a
write that failed or was stopped never count, and a rewrite takes effect at once,
when its record replaces the earlier one, whatever the number of files of each.
Stream batches keep a record each, so a batch written again replaces its own
files only.  Files that no longer count are kept under a name starting with
``_superseded-``, which Spark skips too; they can be deleted at any time.
A folder without a record (of another writer) counts with all its Parquet files.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyarrow import fs as pafs

from lakecurate.sources.paths import filesystem

RECORD, SUPERSEDED = "_files", "_superseded-"
FILE_FACTS = ("rows", "size_bytes", "sha256", "kv_metadata")


@dataclass(frozen=True)
class LabelRecord:
    """What is known of each file by name (see ``FILE_FACTS``), the digest of all rows (see ``operators.digests``), and the names of records that no longer count."""

    files: dict[str, dict]
    digest: str | None = None
    replaces: list[str] = field(default_factory=list)

    @property
    def rows(self) -> int:
        return sum(facts["rows"] for facts in self.files.values())


def is_record(name: str) -> bool:
    return name.startswith(RECORD) and name.endswith(".json")


def read_records(store: pafs.FileSystem, folder: str, names: list[str]) -> dict[str, LabelRecord]:
    """The records among ``names`` that count."""
    found = {}
    for name in filter(is_record, names):
        with store.open_input_stream(f"{folder}/{name}") as file:
            found[name] = LabelRecord(**json.loads(file.read()))
    gone = {name for record in found.values() for name in record.replaces}
    return {name: record for name, record in found.items() if name not in gone}


def commit_label(root: str, table: str, label: str, files: dict[str, dict], digest: str | None = None, batch: str = "") -> None:
    """Make ``files`` (facts by name) the content of a label, or of a stream ``batch`` in it; none empties it."""
    store, base = filesystem(root)
    folder = f"{base.rstrip('/')}/{table}/year={label}"
    names = [info.base_name for info in store.get_file_info(pafs.FileSelector(folder)) if info.type == pafs.FileType.File]
    own = f"{RECORD}-{batch}.json" if batch else f"{RECORD}.json"
    others = [] if batch else [name for name in names if is_record(name) and name != own]
    hidden = f"{folder}/.tmp-{uuid.uuid4().hex}.json"
    with store.open_output_stream(hidden) as file:
        file.write(json.dumps(asdict(LabelRecord(files, digest, others)), sort_keys=True).encode())
    store.move(hidden, f"{folder}/{own}")
    for name in names:
        if name.endswith(".parquet") and not name.startswith(("_", ".")) and name not in files and name.startswith(batch):
            store.move(f"{folder}/{name}", f"{folder}/{SUPERSEDED}{uuid.uuid4().hex[:8]}-{name}")
