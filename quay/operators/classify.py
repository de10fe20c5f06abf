"""Parse and classify object keys: the routing decision for every landed object.

Rules, first match wins:

1. the domain ends with the archive suffix: ``ignore`` (an archived original);
2. a directory segment starts with '.': ``access`` for an access-control file,
   ``purge`` for a cleanup file, else ``ignore``;
3. fewer than three segments or an empty file name (a folder marker): ``ignore``;
4. extension xml, xls, xlsx or md: ``convert``, with its converter;
5. anything else: ``catalog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quay.functions import keys as K

CLASSIFIED_COLUMNS = ["source", "domain", "file_name", "extension", "action", "converter",
                      "table_name", "partition_keys", "partition_values"]


def action_of(seg, domain, file_name, extension):
    """(action, converter) from the key's segments, domain, file name and extension."""
    converter = F.lit(None).cast("string")
    for ext, conv in K.CONVERTERS.items():
        converter = F.when(extension == ext, F.lit(conv)).otherwise(converter)
    action = (
        F.when(domain.endswith(K.ARCHIVE_SUFFIX), F.lit("ignore"))
        .when(K.dot_directory_in(seg),
              F.when(file_name.contains(K.ACCESS_FILE), F.lit("access"))
              .when(file_name.contains(K.CLEANUP_FILE), F.lit("purge"))
              .otherwise(F.lit("ignore")))
        .when((F.size(seg) < 3) | (file_name == ""), F.lit("ignore"))
        .when(extension.isin(*K.CONVERTERS), F.lit("convert"))
        .otherwise(F.lit("catalog")))
    return action, F.when(action == "convert", converter)


def classify_objects(df: DataFrame, key_col: str = "key") -> DataFrame:
    """Add source, domain, file name, extension, action, converter, table name and partitions.

    Works on any DataFrame with a key column (listings, decoded notifications,
    file bodies). Purely narrow: no shuffle. The key is split once into a
    helper column that every derived field reads.
    """
    out = df.withColumn("_seg", K.segments(key_col))
    seg = F.col("_seg")
    out = out.withColumns({
        "source": F.get(seg, 0),
        "domain": F.get(seg, 1),
        "file_name": F.try_element_at(seg, F.lit(-1)),
        "_dirs": K.dirs_of_segments(seg),
    })
    out = out.withColumn("extension", K.extension_of(F.col("file_name")))
    action, converter = action_of(seg, F.col("domain"), F.col("file_name"), F.col("extension"))
    dirs = F.col("_dirs")
    return out.withColumns({
        "action": action,
        "converter": converter,
        "table_name": K.table_name_of(F.col("domain")),
        "partition_keys": K.partition_keys_of(dirs),
        "partition_values": K.partition_values_of(dirs),
    }).drop("_seg", "_dirs")
