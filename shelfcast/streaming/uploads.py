"""Streaming ingestion of uploaded sales-matrix files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import cached
from shelfcast.sources import schemas, uploads
from shelfcast.sources.published import StoredTable
from shelfcast.streaming.feed import MicroBatchJob


class UploadIntake(MicroBatchJob):
    """Appends valid lines' cells to a long-format table, quarantines invalid lines, and writes a receipt per file.

    Files are deduplicated by ``upload_id`` within and across batches, so each is ingested once.
    ``plans.intake.latest_cells`` resolves conflicting cell values between files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.cells = StoredTable(
            spark,
            f"{folder}/cells",
            schema=f"{schemas.IDENTIFIER_FIELDS}, d string, sales int, upload_id bigint, line_no int, position int",
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", schema=uploads.QUARANTINE_SCHEMA
        )
        self.receipts = StoredTable(
            spark,
            f"{folder}/receipts",
            schema="upload_id bigint, file_name string, day_columns int, "
            "good_lines bigint, bad_lines bigint, units bigint",
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        new_files_df = batch_df.dropDuplicates(["upload_id"]).join(
            self.receipts.read(), "upload_id", "left_anti"
        )
        with cached(uploads.validate_lines(new_files_df, uploads.MATRIX)) as lines_df:
            self.cells.append(uploads.parse_matrix_cells(lines_df), batch_label)
            self.quarantine.append(uploads.get_rejected_lines(lines_df), batch_label)
            self.receipts.append(
                uploads.build_matrix_receipts(new_files_df, lines_df), batch_label
            )

    def result(self) -> DataFrame:
        return self.receipts.read()
