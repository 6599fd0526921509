"""URL and user-agent dictionaries built from their line files.

A line's id is its 0-based line number. Only the first line of each exact text
becomes an entry (case and white space count), and lines longer than the
stored column allows are left out. The URL dictionary gets one extra entry,
the empty string, meaning "no referral".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.operators.ordering import with_position
from clickpulse.schemas import AGENT_MAX_CHARS, URL_MAX_CHARS


def read_line_file(spark: SparkSession, path: str) -> DataFrame:
    """A dictionary text file as ``(line_no bigint, line string)``, 0-based.

    The file is read whole, one row per file, because line numbers are its
    ids and need the file's order; dictionary files are small. Lines end in
    LF or CRLF, and a final line break adds no empty line, since an empty last
    entry would duplicate the "no referral" entry. An empty file has no lines.
    """
    text = spark.read.text(path, wholetext=True)
    body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
    parts = F.when(F.col("value") == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(body, r"\r?\n", -1))
    lines = text.select(F.posexplode(parts).alias("line_no", "line"))
    return lines.select(F.col("line_no").cast("long"), "line")


def _first_of_each_text(lines: DataFrame, max_chars: int) -> DataFrame:
    fit = lines.filter(F.char_length("line") <= max_chars)
    return fit.groupBy("line").agg(F.min("line_no").alias("line_no"))


def build_dest_dictionary(dest_lines: DataFrame) -> DataFrame:
    """Destination dictionary ``(id int, url string)``.

    The "no referral" entry ``''`` takes the id after the last line number,
    unless a line already made ``''`` an entry; it joins the candidate lines
    before the per-text minimum, so an earlier ``''`` line keeps its own id.
    """
    sentinel = (dest_lines.agg((F.max("line_no") + 1).alias("line_no"))
                .filter(F.col("line_no").isNotNull())
                .select(F.lit("").alias("line"), "line_no"))
    candidates = (dest_lines.filter(F.char_length("line") <= URL_MAX_CHARS)
                  .select("line", "line_no").unionByName(sentinel))
    entries = candidates.groupBy("line").agg(F.min("line_no").alias("line_no"))
    return entries.select(F.col("line_no").cast("int").alias("id"), F.col("line").alias("url"))


def build_agent_dictionary(agent_lines: DataFrame) -> DataFrame:
    """User-agent dictionary ``(id int, name string)``, no extra entry."""
    entries = _first_of_each_text(agent_lines, AGENT_MAX_CHARS)
    return entries.select(F.col("line_no").cast("int").alias("id"), F.col("line").alias("name"))


def grow_dictionary(dictionary: DataFrame, texts: DataFrame, max_chars: int, first_id: int) -> DataFrame:
    """The dictionary with an entry for each further ``text`` of at most ``max_chars`` characters.

    Existing ids stay. New ones follow the code-point order of the texts
    without gaps, from ``first_id`` or after the largest id in use.
    """
    name = dictionary.columns[1]
    largest = dictionary.agg(F.max("id")).first()[0]
    first_id = max(first_id, -1 if largest is None else largest + 1)
    new = (texts.filter(F.char_length("text") <= max_chars).distinct()
           .join(dictionary.select(F.col(name).alias("text")), "text", "left_anti"))
    numbered = with_position(new, [F.asc("text")])
    return dictionary.unionByName(numbered.select((F.col("pos") + first_id - 1).cast("int").alias("id"), F.col("text").alias(name)))


def _line_rejects(lines: DataFrame, max_chars: int, file: str) -> DataFrame:
    first_no = F.min("line_no").over(Window.partitionBy("line"))
    reason = (F.when(F.char_length("line") > max_chars, F.lit("too_long"))
              .when(F.col("line_no") != first_no, F.lit("repeated")))
    return (lines.select(F.lit(file).alias("file"), "line_no", "line", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def dictionary_rejects(dest_lines: DataFrame, agent_lines: DataFrame) -> DataFrame:
    """Lines that give no dictionary entry: ``too_long`` or ``repeated``."""
    return _line_rejects(dest_lines, URL_MAX_CHARS, "dests").unionByName(
        _line_rejects(agent_lines, AGENT_MAX_CHARS, "agents"))


def write_dictionary(dictionary: DataFrame, path: str) -> None:
    """Store a dictionary as one small Parquet file that readers can broadcast."""
    dictionary.coalesce(1).write.mode("overwrite").parquet(path)
