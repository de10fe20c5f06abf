"""Column expressions over object keys and bucket names.

A landed key looks like ``source/domain/[partition dirs/]name.ext``. All
functions here are built-in Spark expressions, so they run inside whole-stage
code generation and need no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix appended to the domain segment to form the archive folder of converted originals.
ARCHIVE_SUFFIX = "-gen-raw"

# File names of control files found in a directory whose name starts with a dot.
ACCESS_FILE = "access-config.txt"
CLEANUP_FILE = "cleanup.txt"

# Extensions that need conversion before cataloguing, and the converter for each.
CONVERTERS = {"xml": "xml", "xls": "excel", "xlsx": "excel", "md": "markdown"}

# Separator between tenant and zone in a bucket name: <tenant>-s3-<zone>-<layer>.
TENANT_SEPARATOR = "-s3-"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segments(key: Column | str) -> Column:
    """The key split on '/', keeping empty segments (a folder marker ends with '')."""
    return F.split(_c(key), "/", -1)


def source_of(key: Column | str) -> Column:
    """Segment 1 of the key."""
    return F.get(segments(key), 0)


def domain_of(key: Column | str) -> Column:
    """Segment 2 of the key, null when absent."""
    return F.get(segments(key), 1)


def file_name_of(key: Column | str) -> Column:
    """The last segment of the key ('' for a folder marker)."""
    return F.try_element_at(segments(key), F.lit(-1))


def extension_of(file_name: Column) -> Column:
    """Lower-cased text after the last dot, or the whole name when it has no dot."""
    return F.lower(F.when(file_name.contains("."), F.substring_index(file_name, ".", -1))
                   .otherwise(file_name))


def directory_of(key: Column | str) -> Column:
    """The key up to, and without, its last '/' ('' when there is none)."""
    k = _c(key)
    return F.when(k.contains("/"), F.regexp_extract(k, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def partition_dirs(key: Column | str) -> Column:
    """Segments 3 to second-last: the directories between domain and file name."""
    return dirs_of_segments(segments(key))


def dirs_of_segments(seg: Column) -> Column:
    """Segments 3 to second-last of an already split key."""
    return F.filter(seg, lambda s, i: (i >= 2) & (i < F.size(seg) - 1))


def partition_keys_of(dirs: Column) -> Column:
    """Text before the first '=', or ``partition_<i>`` for a directory without '='."""
    return F.transform(
        dirs,
        lambda s, i: F.when(F.instr(s, "=") > 0, F.substring_index(s, "=", 1))
        .otherwise(F.concat(F.lit("partition_"), i.cast("string"))))


def partition_values_of(dirs: Column) -> Column:
    """Text after the first '=' (null when empty), or the whole directory without '='."""
    return F.transform(
        dirs,
        lambda s: F.when(F.instr(s, "=") > 0, F.nullif(F.substr(s, F.instr(s, "=") + 1), F.lit("")))
        .otherwise(s))


def has_dot_directory(key: Column | str) -> Column:
    """True when any directory segment (all but the last) starts with a dot."""
    return dot_directory_in(segments(key))


def dot_directory_in(seg: Column) -> Column:
    """True when any directory segment of an already split key starts with a dot."""
    return F.exists(F.filter(seg, lambda s, i: i < F.size(seg) - 1), lambda s: s.startswith("."))


def table_name_of(domain: Column) -> Column:
    """Catalog table name of a domain: '-' replaced by '_'."""
    return F.replace(domain, F.lit("-"), F.lit("_"))


def archive_key_of(key: Column | str) -> Column:
    """The key with the archive suffix appended to segment 2, the rest kept."""
    return F.array_join(
        F.transform(segments(key), lambda s, i: F.when(i == 1, F.concat(s, F.lit(ARCHIVE_SUFFIX))).otherwise(s)),
        "/")


def replace_extension(key: Column | str, new_ext: str) -> Column:
    """Replace only the last extension of the file name (append when it has none)."""
    k = _c(key)
    return F.when(file_name_of(k).contains("."), F.regexp_replace(k, r"\.[^./]*$", "." + new_ext)) \
        .otherwise(F.concat(k, F.lit("." + new_ext)))


def tenant_of(bucket: Column | str) -> Column:
    """Bucket text before the first '-s3-', null when the bucket has none."""
    b = _c(bucket)
    return F.when(F.instr(b, TENANT_SEPARATOR) > 0, F.substring_index(b, TENANT_SEPARATOR, 1))


def form_decode(raw: Column | str) -> Column:
    """Form-decode a notification key: '+' is a space, %XX bytes are UTF-8.

    A key that does not decode (a stray '%') is kept as given.
    """
    r = _c(raw)
    return F.coalesce(F.try_url_decode(r), r)
