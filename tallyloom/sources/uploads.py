"""Read uploaded CSV extracts from files or from an ``order_lines`` table."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from tallyloom.operators.cleaning import cast_lines
from tallyloom.operators.ordering import assign_sequential_ids
from tallyloom.session import repartition_small_input
from tallyloom.sources.decoding import UnreadableFile, csv_rows
from tallyloom.sources.extract import (
    DEFAULT_LAYOUT,
    Extract,
    IncompleteExtract,
    Layout,
    require_field_positions,
    field_value_exprs,
)
from tallyloom.sources.files import (
    StoredFile,
    create_listing_df,
    prepare_files_for_scan,
    scan_files,
)
from tallyloom.storage import Workspace
from tallyloom.tables import ORDER_LINES

# Prefix of source_name for all facts loaded from this source.
SOURCE_LABEL = "CSV Local: "

_FILE_NAME_SQL = "substring_index(file_path, '/', -1) AS file_name"
_UNQUOTED_FIELD_PATTERN = r'(?!")[^,\n]*+'
_QUOTED_FIELD_PATTERN = r'(?:^[\r\n]*|(?<=,))"(?:[^"]++|"")*+"'


def select_raw_lines(order_lines: DataFrame) -> DataFrame:
    """Return ``order_lines`` with standard column names, leaving the values as strings."""
    # Keep adjacent rows in the same partition, since they tend to share an order, date and customer.
    repartitioned_df = repartition_small_input(order_lines, "row_seq div 256")
    return repartitioned_df.withColumnRenamed("sales_amount", "revenue")


def parse_order_lines(order_lines: DataFrame) -> DataFrame:
    """Cast all rows to typed values. For uploads, unit price is always derived from revenue and quantity."""
    return cast_lines(select_raw_lines(order_lines))


def extract(order_lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> Extract:
    """Build an extract from ``order_lines``. The schema is fixed, so only the layout's date formats apply."""
    return _extract(order_lines, layout, problem="NULL")


def extract_files(
    files: Sequence[StoredFile], workspace: Workspace, layout: Layout = DEFAULT_LAYOUT
) -> Extract:
    """Build an extract using ``read_csv_files``, adding a problem row for each zero-byte file."""
    empty_files_df = create_listing_df(
        workspace.spark, [file for file in files if not file.file_length]
    )
    problems_df = empty_files_df.selectExpr(
        "-file_no AS row_seq", _FILE_NAME_SQL, "'unreadable: no header' AS problem"
    )
    lines_df = read_csv_files(files, workspace, layout).unionByName(
        problems_df, allowMissingColumns=True
    )
    return _extract(lines_df, layout, problem="problem")


def read_csv_files(
    files: Sequence[StoredFile], workspace: Workspace, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Read CSV files with headers as ``order_lines``, numbering rows by file (oldest first) and then by position.

    Column order may differ between files. Fails if all files are empty, or if any file has invalid UTF-8, a missing
    required column, an unclosed quote, mixed line endings or a record with more fields than its header.
    """
    spark = workspace.spark
    scannable_files = prepare_files_for_scan(files, workspace)
    if not scannable_files:
        raise FileNotFoundError("There is no CSV file with any content to load")
    files_by_number = {file.file_no: file for file in scannable_files}
    headers_df = workspace.materialize(
        _read_validated_headers(spark, scannable_files), "headers"
    )

    # Spark applies one schema to all files in a scan, so run a separate scan for each column count.
    files_by_column_count = defaultdict(list)
    header_positions = []
    for header_line, file_numbers in (
        headers_df.groupBy("header_line").agg(collect_list("file_no")).toLocalIterator()
    ):
        header = _parse_header(
            header_line, file_path := files_by_number[min(file_numbers)].file_path
        )
        header_positions.append(
            (header_line, require_field_positions(header, layout.fields, file_path))
        )
        files_by_column_count[len(header)] += map(files_by_number.get, file_numbers)
    mapping_df = spark.createDataFrame(
        header_positions, "header_line string, positions array<int>"
    )
    positions_df = workspace.materialize(
        headers_df.join(mapping_df, "header_line").drop("header_line"), "positions"
    )

    records_df = reduce(
        DataFrame.union,
        (
            _read_csv_records(spark, group, num_columns)
            for num_columns, group in files_by_column_count.items()
        ),
    )
    lines_df = records_df.join(positions_df, "file_no").selectExpr(
        "* EXCEPT (cells, positions)", *field_value_exprs()
    )
    numbered_df = assign_sequential_ids(
        lines_df, ["file_no", "position"], workspace, "uploaded_lines"
    ).rows
    return numbered_df.withColumnsRenamed(
        {"id": "row_seq", "revenue": "sales_amount"}
    ).select(ORDER_LINES.columns)


def _extract(order_lines: DataFrame, layout: Layout, problem: str) -> Extract:
    typed_df = cast_lines(
        select_raw_lines(order_lines), date_formats=layout.date_formats
    )
    source_name = f"concat('{SOURCE_LABEL}', file_name)"
    return Extract.of(
        "uploads", typed_df, source_name=source_name, seq="row_seq", problem=problem
    )


def _read_validated_headers(
    spark: SparkSession, files: Sequence[StoredFile]
) -> DataFrame:
    """Read each file's header line, failing on any invalid UTF-8, which the CSV reader would silently replace."""

    def read_lines(paths: list[str]) -> DataFrame:
        position_sql = "struct(_metadata.file_block_start, monotonically_increasing_id()) AS position"
        return spark.read.text(paths).selectExpr("value", "_metadata", position_sql)

    validated_sql = (
        "if(is_valid_utf8(value), value, raise_error(file_path || ' is not UTF-8'))"
    )
    first_line = expr(
        f"min_by(value, if(trim({validated_sql}) != '', position, NULL)) AS header_line"
    )
    return scan_files(spark, files, read_lines).groupBy("file_no").agg(first_line)


def _parse_header(line: str | None, file_path: str) -> list[str | None]:
    try:
        return csv_rows((line or "").encode())[0]
    except UnreadableFile as error:
        raise IncompleteExtract(
            f"{file_path} has no readable header: {error}"
        ) from error


def _read_csv_records(
    spark: SparkSession, files: Sequence[StoredFile], num_columns: int
) -> DataFrame:
    """Read CSV records and validate their raw text.

    Spark only exposes the raw text of corrupt records. Adding an extra column to the schema marks every record as
    corrupt, except those with exactly one field too many.
    """
    column_names = [f"cell_{n}" for n in range(num_columns)]
    read_csv = partial(
        spark.read.csv,
        schema=", ".join(
            f"{name} string" for name in (*column_names, "spare", "irregular")
        ),
        header=True,
        multiLine=True,
        escape='"',
        columnNameOfCorruptRecord="irregular",
    )
    # Short records are allowed. Extra fields mean shifted values, and an unclosed quote consumes the following lines.
    # Spark infers the line separator from a file's first line ending, so a different one would end up inside a field.
    masked_record = regexp_replace("irregular", _QUOTED_FIELD_PATTERN, "quoted")
    is_valid = masked_record.rlike(
        rf"^[\r\n]*+{_UNQUOTED_FIELD_PATTERN}(?:,{_UNQUOTED_FIELD_PATTERN}){{0,{num_columns - 1}}}+(?<!\r)\z"
    )
    error_suffix = (
        " has an unclosed quote, mixed line ends or a record longer than its header"
    )
    return scan_files(spark, files, read_csv).select(
        "file_no",
        expr(_FILE_NAME_SQL),
        col("modified_at").alias("uploaded_at"),
        monotonically_increasing_id().alias("position"),
        when(is_valid, array(*column_names))
        .otherwise(expr(f"raise_error(file_path || '{error_suffix}')"))
        .alias("cells"),
    )
