"""Header CSV files read by column *name*, file by file.

Spark's CSV reader binds a schema by position, so files whose headers order
columns differently (or add one) would silently swap values.  Here each
file's own header decides: text is read line by line with its file path, lines
that a quoted line break cut apart are joined again (:func:`records`), the first
record of a file is its header, every record is parsed with ``from_csv`` and
each wanted column is picked by its position in that file's header.  Headers are
aggregated per file and sent to the lines, so no text is shuffled to find its
header, and one large file is parsed by as many tasks as it has splits.

A header-only file yields no rows; a column missing from a header is NULL;
extra columns are dropped; empty fields are NULL; spaces are kept; blank lines
and a byte order mark are skipped.  Whole numbers may be written ``2.0``.  Text
that is no number in a number column is an error, or is flagged for the caller
to judge; it never becomes NULL.  A missing path raises, it does not give an
empty result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import stored

CSV_READ_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE",
                    "escape": '"', "multiLine": "true"}
#: Texts that spreadsheet and data-frame programs write or read as missing values.
MISSING_TEXTS = ("", "NA", "N/A", "n/a", "#N/A", "<NA>", "NaN", "nan", "NULL", "null", "None")
#: Where :func:`parse_by_header` says that a record has text in a number column.
UNREADABLE = "unreadable"


def _fields(width: int) -> str:
    return ", ".join(f"c{i} STRING" for i in range(width))


def _as_array(parsed: F.Column, width: int) -> F.Column:
    return F.array(*[parsed.getField(f"c{i}") for i in range(width)])


def literal_path(path: str) -> str:
    """A path whose special characters don't act as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files with the file they come from and a read-order id."""
    paths = [path] if isinstance(path, str) else list(path)
    # Only line feeds end a line, so that other line ends inside quotes are kept.
    text = spark.read.format("text").option("lineSep", "\n").load(paths)
    return (text.select(F.col("value"),
                        F.col("_metadata.file_path").alias("_path"),
                        F.col("_metadata.file_name").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.col("_metadata.file_modification_time").alias("_modified"))
            .withColumn("_line", F.monotonically_increasing_id()))


def stored_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """:func:`text_lines` in a table of few files, so that many small or large text files are read only once."""
    return stored(text_lines(spark, path), "lines")


def records(lines: DataFrame) -> DataFrame:
    """CSV records from text lines: a line break between quotes doesn't end a record.

    A record ends where the quotes since the start of the file are even.  Each
    split of a file counts its own quotes, and the counts of the splits before
    it, one small row each, are added.  Only files that have a line with an odd
    number of quotes take this way, and joined records are stored; the lines of all
    others are their records.
    """
    odd = (F.char_length("value") - F.char_length(F.translate("value", '"', ""))) % 2
    if not lines.agg(F.max(odd)).first()[0]:
        return _cleaned(lines)
    broken = F.broadcast(lines.where(odd == 1).select("_path").distinct())
    cut = lines.join(broken, "_path", "left_semi").withColumn("_odd", odd)
    split, in_split = ["_path", "_block"], Window.partitionBy("_path", "_block").orderBy("_line")
    splits_before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    open_at = cut.groupBy(*split).agg(F.sum("_odd").alias("_quotes")).select(
        *split, F.coalesce(F.sum("_quotes").over(splits_before), F.lit(0)).alias("_quotes"))
    quotes = F.col("_quotes") + F.coalesce(F.sum("_odd").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = cut.join(open_at, split).withColumn("_begins", F.when(quotes % 2 == 0, F.col("_line")))
    carried = cut.groupBy(*split).agg(F.max("_begins").alias("_last")).select(
        *split, F.last("_last", ignorenulls=True).over(splits_before).alias("_carried"))
    begun = F.last("_begins", ignorenulls=True).over(in_split.rowsBetween(Window.unboundedPreceding, 0))
    parts = F.array_sort(F.collect_list(F.struct("_block", "_line", "value")))  # the lines of one record
    joined = (cut.withColumn("_begun", begun).join(carried, split).withColumn("_record", F.coalesce("_begun", "_carried"))
              .groupBy("_path", "_file", "_modified", "_record").agg(parts.alias("_parts"))
              .select(F.array_join(F.transform("_parts", lambda p: p["value"]), "\n").alias("value"), "_path", "_file",
                      F.col("_parts")[0]["_block"].alias("_block"), "_modified", F.col("_record").alias("_line")))
    return stored(_cleaned(lines.join(broken, "_path", "left_anti").select(*joined.columns).unionByName(joined)), "records")


def _cleaned(found: DataFrame) -> DataFrame:
    """Records without a byte order mark and the rest of a line end; blank ones are left out."""
    return found.withColumn("value", F.regexp_replace("value", "^\ufeff|\r$", "")).where("value <> ''")


def file_headers(found: DataFrame) -> DataFrame:
    """One row per file: path, name, modification time, its header record and that record's id."""
    return (found.where(F.col("_block") == 0)
            .groupBy("_path", "_file", "_modified")
            .agg(F.min_by("value", "_line").alias("_header"), F.min("_line").alias("_header_line")))


def whole_number(text: Column, dtype: str) -> Column:
    """Whole number of at most ``dtype``'s size from text such as ``2`` or ``2.0``, halves to even; NULL if there is none."""
    return F.bround(text.try_cast("decimal(38,10)"), 0).try_cast(dtype)


def parse_by_header(found: DataFrame, columns: dict[str, str], file_column: str | None = "file_name",
                    headers: DataFrame | None = None, keep: tuple[str, ...] = (), missing: tuple[str, ...] = ("",),
                    flag_unreadable: bool = False) -> DataFrame:
    """Data records parsed with their own file's header; ``columns`` maps wanted names to types.

    Fields whose text is in ``missing`` are NULL.  With ``flag_unreadable`` a
    boolean column :data:`UNREADABLE` marks records with text in a number
    column; without it they raise an error.
    """
    headers = headers if headers is not None else stored(file_headers(found), "headers")
    width_row = headers.agg(F.max(F.size(F.split("_header", ",", -1))).alias("w")).first()
    width = max(int(width_row["w"] or 1), len(columns)) + 1
    schema = _fields(width)
    header_names = _as_array(F.from_csv(F.col("_header"), schema, CSV_READ_OPTIONS), width)
    positions = [F.nullif(F.array_position("_names", name), F.lit(0)).cast("int").alias(f"_at{i}") for i, name in enumerate(columns)]
    named = headers.select("_path", "_header_line", header_names.alias("_names")).select("_path", "_header_line", *positions)
    is_data = F.col("_line") != F.col("_header_line")
    data = (found.join(F.broadcast(named), "_path").where(is_data)
            .withColumn("_values", _as_array(F.from_csv(F.col("value"), schema, CSV_READ_OPTIONS), width)))
    # In steps, each of which names its results: one expression for all grows so long that the JVM doesn't compile its code.
    kept = [c for c in data.columns if c not in ("value", "_values") and not c.startswith("_at")]
    fields = [F.col(f"_text{i}") for i in range(len(columns))]
    data = data.select(*kept, *[F.element_at("_values", F.col(f"_at{i}")).alias(f"_text{i}") for i in range(len(columns))])
    data = data.select(*kept, *[F.when(~f.isin(*missing), f).alias(f"_text{i}") for i, f in enumerate(fields)])
    numbers = {i: dtype for i, dtype in enumerate(columns.values()) if dtype.lower() != "string"}
    data = data.select(*kept, *fields, *[whole_number(fields[i], dtype).alias(f"_number{i}") for i, dtype in numbers.items()])
    picked, unreadable = [], F.lit(False)
    for i, (name, dtype) in enumerate(columns.items()):
        value = fields[i]
        if i in numbers:
            number = F.col(f"_number{i}")
            bad = value.isNotNull() & number.isNull()
            unreadable = unreadable | bad
            # is_data again, as the optimizer may evaluate this before header lines are filtered out
            value = number if flag_unreadable else F.when(is_data & bad, F.raise_error(F.concat(
                F.lit(f"no {dtype} in column {name} of "), F.col("_file"), F.lit(": "), value)).cast(dtype)).otherwise(number)
        picked.append(value.alias(name))
    if flag_unreadable:
        picked.append(unreadable.alias(UNREADABLE))
    out = ([F.col("_file").alias(file_column)] if file_column else []) + [F.col(k) for k in keep] + picked
    return data.select(*out)


def read_csv_by_header(spark: SparkSession, path: str | list[str], columns: dict[str, str],
                       file_column: str | None = "file_name") -> DataFrame:
    """Rows of every CSV file under ``path``; ``columns`` maps wanted names to Spark SQL types."""
    return parse_by_header(records(stored_lines(spark, path)), columns, file_column)


def header_names(header_line: Column | str) -> Column:
    """Column names in a header line, without quotes around them."""
    return F.transform(F.split(header_line, ",", -1), lambda n: F.regexp_replace(n, '^"(.*)"$', "$1"))


def read_bulk_orders(spark: SparkSession, path: str) -> DataFrame:
    """The ten order columns of a bulk order file, all as text; a header that lacks one of them raises."""
    found = records(stored_lines(spark, path))
    headers = stored(file_headers(found), "headers")
    required = F.array(*map(F.lit, ORDER_FILE_COLUMNS))
    short = headers.select(F.array_except(required, header_names("_header")).alias("missing")).where(
        "size(missing) > 0").first()
    if short:
        raise ValueError(f"Missing required columns: {list(short['missing'])}")
    return parse_by_header(found, dict.fromkeys(ORDER_FILE_COLUMNS, "string"), file_column=None, headers=headers)


ORDER_FILE_COLUMNS = {
    "order_id": "bigint", "customer_id": "bigint", "product_id": "bigint", "quantity": "int",
    "unit_price": "string", "discount_pct": "string", "total_amount": "string", "status": "string",
    "order_date": "string", "updated_at": "string",
}

STOCK_FILE_COLUMNS = {
    "product_id": "bigint", "warehouse": "string", "quantity_on_hand": "int", "reorder_level": "int",
    "last_updated": "string",
}


def read_order_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Delivered order files: file_name plus the ten order columns (ids typed, the rest as text)."""
    return read_csv_by_header(spark, path, ORDER_FILE_COLUMNS)


def read_stock_file(spark: SparkSession, path: str) -> DataFrame:
    """A warehouse stock snapshot CSV, columns by header name."""
    return read_csv_by_header(spark, path, STOCK_FILE_COLUMNS, file_column=None)


#: The numbered folder that a delivery's order file lies in.
DELIVERY_FOLDER = r"/([0-9]+)/[^/]+$"


def delivery_id(path: Column | str) -> Column:
    """Number of the folder a file lies in; a file in another folder gets a number made from its path."""
    return F.coalesce(F.regexp_extract(path, DELIVERY_FOLDER, 1).try_cast("bigint"),
                      F.xxhash64(path).bitwiseAND(F.lit(2 ** 63 - 1)))


def read_delivered_lines(found: DataFrame, headers: DataFrame | None = None, missing: tuple[str, ...] = ("",)) -> DataFrame:
    """Order lines from the records of delivered files, with ``delivery_id`` and :data:`UNREADABLE`."""
    return parse_by_header(found, ORDER_FILE_COLUMNS, file_column=None, headers=headers, keep=("_path",), missing=missing,
                           flag_unreadable=True).withColumn("delivery_id", delivery_id("_path")).drop("_path")


def file_list(files: DataFrame) -> DataFrame:
    """The files of a ``binaryFile`` source, without reading them; Spark leaves out files of no bytes."""
    return files.select("path", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("_file"),
                        F.col("_metadata.file_modification_time").alias("_modified"))


def empty_files(spark: SparkSession, pattern: str) -> DataFrame:
    """The CSV files of no bytes that match a pattern of files or folders, with the columns of :func:`file_list`."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(conf)
    found = [f for s in fs.globStatus(path) or [] for f in (fs.listStatus(s.getPath()) if s.isDirectory() else [s])]
    rows = [(p := f.getPath().toString(), p, f.getPath().getName(), f.getModificationTime()) for f in found
            if f.isFile() and f.getLen() == 0 and f.getPath().getName().endswith(".csv")]
    return spark.createDataFrame(rows, "path string, _path string, _file string, millis long").select(
        "path", "_path", "_file", F.timestamp_millis("millis").alias("_modified"))


def read_deliveries(spark: SparkSession, path: str, missing: tuple[str, ...] = ("",)) -> tuple[DataFrame, DataFrame]:
    """The order files below ``path`` as the load takes them: deliveries, those of empty files too, and their lines."""
    found = records(stored_lines(spark, path))
    headers = stored(file_headers(found), "headers")
    files = file_list(spark.read.format("binaryFile").load(path)).unionByName(empty_files(spark, path))
    landing = files.join(headers.select("_path", "_header"), "_path", "left").select(
        delivery_id("_path").alias("delivery_id"), F.col("_file").alias("file_name"), F.lit(None).cast("string").alias("feed"),
        F.col("_modified").alias("delivered_at"), F.coalesce("_header", F.lit("")).alias("header_line"))
    return landing, read_delivered_lines(found, headers, missing)
