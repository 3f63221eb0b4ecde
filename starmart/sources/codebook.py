"""Code lists: parse SAS ``proc format`` label text and build decoding lookups.

The label file is a sequence of ``value NAME`` blocks holding ``CODE = 'LABEL'``
entries and closed by ``;``.  Comments (``/* ... */``) may span lines.  The
parser works on the lines as rows: per-line regular expressions find the
comment, block and entry tokens, and the two pieces of state that cross line
boundaries (inside a comment, current block) are carried forward with a
parallel forward fill, so no step needs the whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import excluded_country_label
from starmart.operators.relational import assert_unique_key, forward_fill

PORT_FORMAT = "$i94prtl"
COUNTRY_FORMAT = "i94cntyl"
MODE_FORMAT = "i94model"
STATE_FORMAT = "i94addrl"

# A quoted string with doubled quotes standing for one quote character.
_SQ = r"'(?:[^']|'')*'"
_DQ = r'"(?:[^"]|"")*"'
# Tokens of the effective (comment-free) text: block start, block end, entry.
_BLOCK_START = r"value\s+(\$?[A-Za-z0-9_]+)"
_ENTRY = rf"({_SQ}|{_DQ}|[^\s=;'\"]+)\s*=\s*({_SQ}|{_DQ})"
_TOKEN = rf"{_BLOCK_START}|;|{_ENTRY}"


def _unquote(c):
    """Strip one pair of outer quotes and turn doubled quotes into one."""
    single = c.startswith("'")
    double = c.startswith('"')
    body = F.substring(c, F.lit(2), F.length(c) - F.lit(2))
    return (F.when(single, F.replace(body, F.lit("''"), F.lit("'")))
            .when(double, F.replace(body, F.lit('""'), F.lit('"')))
            .otherwise(c))


def _comment_free_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without carriage returns and without comment text.

    For each line two readings are computed: starting outside a comment and
    starting inside one.  Each reading tells whether the line ends inside a
    comment.  When both readings end alike the line sets the state; otherwise
    it passes the incoming state through.  A forward fill of those settings
    gives the state at the start of every line.
    """
    line = F.regexp_replace(F.col("line"), "\r", "")
    closed = r"/\*.*?\*/"
    opened = r"/\*.*$"
    from_out_closed = F.regexp_replace(line, closed, "")
    from_out = F.regexp_replace(from_out_closed, opened, "")
    ends_in_from_out = from_out_closed.contains("/*")
    has_close = F.instr(line, "*/") > 0
    after_close = F.regexp_replace(line, r"^.*?\*/", "")
    after_close_closed = F.regexp_replace(after_close, closed, "")
    from_in = F.when(has_close, F.regexp_replace(after_close_closed, opened, "")).otherwise(F.lit(""))
    ends_in_from_in = F.when(has_close, after_close_closed.contains("/*")).otherwise(F.lit(True))
    sets = F.when(ends_in_from_out == ends_in_from_in, ends_in_from_out)
    staged = lines.select("line_no", from_out.alias("_out"), from_in.alias("_in"), sets.alias("_sets"))
    filled = forward_fill(staged, "line_no", "_sets", "_starts_in", include_current=False)
    return filled.select(
        "line_no",
        F.when(F.coalesce(F.col("_starts_in"), F.lit(False)), F.col("_in")).otherwise(F.col("_out")).alias("text"),
    )


def _whole_entries(lines: DataFrame) -> DataFrame:
    """Lines that end within an entry, joined with the following lines that finish it.

    A line ends within an entry if anything but white space follows its last
    complete token.  Only such runs of lines are gathered, one statement at most.
    """
    rest = F.element_at(F.split("text", _TOKEN, -1), -1)
    lines = lines.filter(F.col("text").rlike(r"\S")).withColumn("_open", rest.rlike(r"\S"))
    lines = forward_fill(lines, "line_no", "_open", "_goes_on", include_current=False)
    lines = lines.withColumn("_start", F.when(~F.coalesce("_goes_on", F.lit(False)), F.col("line_no")))
    runs = forward_fill(lines, "line_no", "_start", "_first").groupBy("_first").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_lines"))
    return runs.select(F.col("_first").alias("line_no"), F.array_join("_lines.text", "\n").alias("text"))


def load_codebook(label_text: DataFrame) -> DataFrame:
    """Parse label-file lines ``(line_no, line)`` into ``(format, code, label)``.

    One row per entry inside a block.  ``format`` is the block name as written
    (it may start with ``$``); ``code`` is the code without quotes; ``label``
    is trimmed of spaces at both ends.  Doubled quotes stand for one quote.
    Entries may go on over lines and around comments; those outside blocks are ignored.  A code repeated within one format
    fails the query.
    """
    text = _whole_entries(_comment_free_text(label_text))
    tokens = text.select(
        "line_no",
        F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(_TOKEN), F.lit(0))).alias("pos", "tok"),
    )
    # Order key of each token across the whole file.
    tokens = tokens.withColumn("_seq", F.col("line_no") * F.lit(1 << 20) + F.col("pos"))
    marker = (F.when(F.col("tok") == ";", F.lit(""))
              .when(F.col("tok").rlike(rf"^{_BLOCK_START}$"), F.regexp_extract("tok", rf"^{_BLOCK_START}$", 1)))
    tokens = tokens.withColumn("_marker", marker)
    filled = forward_fill(tokens, "_seq", "_marker", "_block", include_current=False, bucket_width=1 << 36)
    entries = filled.filter(F.col("_marker").isNull() & (F.coalesce(F.col("_block"), F.lit("")) != ""))
    entries = entries.select(
        F.col("_block").alias("format"),
        F.regexp_extract("tok", rf"^{_ENTRY}$", 1).alias("_code"),
        F.regexp_extract("tok", rf"^{_ENTRY}$", 2).alias("_label"),
    )
    rows = entries.select(
        "format",
        _unquote(F.col("_code")).alias("code"),
        F.trim(_unquote(F.col("_label"))).alias("label"),
    )
    return assert_unique_key(rows, ["format", "code"], "label file")


def code_list(code_labels: DataFrame, fmt: str) -> DataFrame:
    """The rows of one list of a ``(fmt, code, label)`` table."""
    return code_labels.filter(F.col("fmt") == F.lit(fmt)).select("code", "label")


def decode_ports(code_labels: DataFrame) -> DataFrame:
    """Port lookup ``(port_code, city, state)``.

    The label is lower-cased and split at commas; the first token is the city
    and the second the state, each trimmed.  A label without a comma gives
    NULL city and state.  Codes are kept exactly as written.
    """
    ports = code_list(code_labels, PORT_FORMAT)
    parts = F.split(F.lower(F.col("label")), ",")
    two = F.size(parts) >= 2
    return ports.select(
        F.col("code").alias("port_code"),
        F.when(two, F.trim(F.get(parts, 0))).alias("city"),
        F.when(two, F.trim(F.get(parts, 1))).alias("state"),
    )


def decode_countries(code_labels: DataFrame) -> DataFrame:
    """Country lookup ``(code int, country)``: trimmed, lower-cased labels,
    leaving out invalid, collapsed and missing-code entries.  Labels are never
    split, commas included."""
    countries = code_list(code_labels, COUNTRY_FORMAT)
    return (countries
            .filter(~excluded_country_label(F.col("label")))
            .select(F.col("code").try_cast("double").try_cast("int").alias("code"),
                    F.lower(F.trim(F.col("label"))).alias("country")))


def codebook_as_code_labels(codebook: DataFrame) -> DataFrame:
    """A parsed codebook in the ``(fmt, code, label)`` layout of the code lists."""
    return codebook.select(F.col("format").alias("fmt"), "code", "label")


def revised_code_labels(code_labels: DataFrame, codebook: DataFrame, formats: tuple[str, ...] = (PORT_FORMAT, COUNTRY_FORMAT)) -> DataFrame:
    """``code_labels`` with the lists named in ``formats`` replaced as a whole by those of a parsed label file."""
    new = codebook.filter(F.col("format").isin(*formats)).select(F.col("format").alias("fmt"), "code", "label")
    return code_labels.filter(~F.col("fmt").isin(*formats)).select("fmt", "code", "label").unionByName(new)
