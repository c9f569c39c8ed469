"""Jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet table per name (``frame_messages``,
``frame_detections``, ``result_messages``, ``evidence_docs``,
``annotation_files``, ``still_predictions``, ``run_files``,
``class_names``).  Jobs that must persist a table write it once under the
session's checkpoint root and return the table read back.
"""

import pathlib

SQL_DIR = pathlib.Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """DuckDB statements stating what some jobs return, over views named like the tables."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
