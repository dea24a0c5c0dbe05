"""Exported report files as text: line-ending conversion and writing each
file under its own name.

Each export is one row holding the whole file, so conversion is a narrow,
row-local expression; files are bounded (report exports, a few hundred KB at
most).  Writing keeps each file's own name, which Spark's text writer cannot
do, so each task writes its rows' files through Arrow's file-system layer,
which reaches local, HDFS and object-store paths alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CRLF = "\r\n"


def to_crlf(body: str | F.Column) -> F.Column:
    """Every line ending (CRLF, LF or a bare CR) becomes CRLF, and a
    non-empty text gains a final CRLF when it has none; idempotent."""
    b = F.col(body) if isinstance(body, str) else body
    unified = F.regexp_replace(b, r"\r\n|\r|\n", CRLF)
    needs_end = (F.length(unified) > 0) & ~unified.endswith(CRLF)
    return F.when(needs_end, F.concat(unified, F.lit(CRLF))).otherwise(unified)


def count_crlf(text: F.Column) -> F.Column:
    return ((F.length(text) - F.length(F.replace(text, F.lit(CRLF), F.lit("")))) / 2).cast("long")


def crlf_exports(export_files: DataFrame) -> DataFrame:
    """Every ``.csv`` export (any case) with CRLF line endings."""
    csv = export_files.where(F.lower(F.col("file_name")).endswith(".csv"))
    out = to_crlf("body")
    return csv.select(
        "export_id", "folder", "file_name", out.alias("body_out"), count_crlf(out).alias("n_lines")
    )


def write_exports(converted: DataFrame, out_root: str) -> None:
    """Write each converted file as ``<out_root>/<folder>/<file_name>``
    with its exact bytes (UTF-8).  The source rows are not touched."""
    root = out_root.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Self-contained, so that tasks need nothing but pandas and pyarrow.
        from pyarrow import fs

        if root.startswith("file:"):
            filesystem, base = fs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
        elif "://" in root:
            filesystem, base = fs.FileSystem.from_uri(root)
        else:
            filesystem, base = fs.LocalFileSystem(), root
        for pdf in batches:
            written = []
            for export_id, folder, name, body in zip(
                pdf["export_id"], pdf["folder"], pdf["file_name"], pdf["body_out"]
            ):
                # The whole folder, so that files of one name stay apart.
                parts = [p for p in folder.replace("\\", "/").replace(":", "").split("/") if p not in ("", ".", "..")]
                target_dir = "/".join([base, *parts])
                filesystem.create_dir(target_dir, recursive=True)
                data = (body or "").encode("utf-8")
                with filesystem.open_output_stream(f"{target_dir}/{name}") as stream:
                    stream.write(data)
                written.append((export_id, len(data)))
            yield pd.DataFrame(written, columns=["export_id", "bytes"])

    result = converted.select("export_id", "folder", "file_name", "body_out").mapInPandas(
        write, "export_id long, bytes long"
    )
    result.write.format("noop").mode("overwrite").save()
