"""What one collection read from each host: disks, counters, program and
directory listings. A host's row carries its own lists, so nothing here needs
a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import fold

GIB = 1024 ** 3
PROGRAM_LISTING = "product get name,vendor,version"
#: Month, day, year, hour, minute and half of the day that start a line of a directory listing.
FILE_TIME = r"(?i)^ *(\d\d)/(\d\d)/(\d{4}) +(0[1-9]|1[0-2]):(\d\d) +([AP])M *$"


def deadlock_count(host_snapshots: DataFrame) -> DataFrame:
    """Each server's running total of deadlocks, as its counter holds it."""
    counters = host_snapshots.select(F.inline("counters"))
    return counters.filter(
        fold(F.col("object_name")).endswith(":locks")
        & (fold(F.col("counter_name")) == "number of deadlocks/sec")
        & (fold(F.col("instance_name")) == "_total")
    ).select("server", F.col("cntr_value").alias("num_of_deadlocks"))


def disk_volumes(host_snapshots: DataFrame) -> DataFrame:
    """Fixed disks (type 3) with a caption: total and free GiB rounded
    half-even to two places, 'Local Disk' for an empty label, and used and
    free percentages (NULL for a zero-size disk)."""
    disks = host_snapshots.select("host", F.inline("disks")).filter("drive_type = 3 and caption is not null")

    def percent(part: Column) -> Column:
        return F.bround(F.try_divide(part * 100, F.col("size")), 2)

    return disks.select(
        "host", F.col("caption").alias("drive"),
        F.bround(F.col("size") / GIB, 2).alias("total_size"), F.bround(F.col("free_space") / GIB, 2).alias("free_space"),
        F.coalesce(F.nullif("volume_name", F.lit("")), F.lit("Local Disk")).alias("label"),
        percent(F.col("size") - F.col("free_space")).alias("used_pct"), percent(F.col("free_space")).alias("free_pct"))


def installed_programs(host_snapshots: DataFrame) -> DataFrame:
    """Program listing lines cut at runs of three or more blanks: the first
    three pieces are name, vendor and version. Header lines are dropped."""
    listings = host_snapshots.select("host", F.inline("output")).filter(
        (F.col("command") == "wmic") & (F.col("argument") == PROGRAM_LISTING))
    pieces = F.filter(F.transform(F.split("line", " {3,}"), lambda piece: F.trim(piece)), lambda piece: piece != "")
    rows = listings.select("host", F.explode("lines").alias("line")).select("host", pieces.alias("pieces"))
    return rows.select("host", *[F.get("pieces", F.lit(i)).alias(name) for i, name in enumerate(("name", "vendor", "version"))]
                       ).filter(F.lower("name") != "name")


def dir_listing_ingest(host_snapshots: DataFrame) -> DataFrame:
    """Files of ``dir`` listings with their folder. A listing is cut at its
    ``Directory of`` lines; characters 1-20 of a file's line are its time,
    21-39 its size and the rest its name."""
    listings = host_snapshots.select("host", F.inline("output")).filter("command = 'dir'")
    folders = F.split(F.array_join("lines", "\n"), "(?md)^.*?Directory of ")
    folder = listings.select("host", F.explode(F.slice(folders, F.lit(2), F.size(folders))).alias("part")) \
        .select("host", F.split("part", "\n").alias("part"))
    lines = folder.select("host", F.trim(F.get("part", F.lit(0))).alias("folder"),
                          F.explode(F.slice("part", F.lit(2), F.size("part"))).alias("line"))

    def time(group: int) -> Column:
        return F.regexp_extract(F.substring("line", 1, 20), FILE_TIME, group)

    def number(group: int) -> Column:
        return time(group).try_cast("int")

    hour = number(4) % 12 + F.when(F.upper(time(6)) == "P", 12).otherwise(0)
    size = F.trim(F.substring("line", 21, 19))
    return lines.filter(size.rlike("^[0-9]+$")).select(
        "host", F.concat("folder", F.lit("\\"), F.expr("substring(line, 40)")).alias("os_file"),
        F.try_make_timestamp_ntz(number(3), number(1), number(2), hour, number(5), F.lit(0)).alias("dt_modified"),
        F.floor(size.try_cast("decimal(20,0)") / 1048576).cast("long").alias("size_mb"),
    ).filter("dt_modified is not null")
