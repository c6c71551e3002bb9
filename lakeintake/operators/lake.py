"""Lake listings: manifests from paths, trash paths, and what a routed delivery supersedes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAKE_ROOT = "/lake"


def parent_of(path: Column) -> Column:
    """Text before the last ``/``."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def manifest_from_paths(listing: DataFrame, root: str = LAKE_ROOT) -> DataFrame:
    """Path-derived manifest columns: ``parent``, ``top`` (first segment below ``root``), ``name``, ``depth``."""
    path = F.col("path")
    prefix = root.rstrip("/") + "/"
    top = F.when(
        path.startswith(prefix), F.regexp_extract(F.substring(path, len(prefix) + 1, 1 << 30), r"^([^/]*)", 1)
    )
    return listing.select(
        "path",
        parent_of(path).alias("parent"),
        top.alias("top"),
        F.regexp_extract(path, r"([^/]*)$", 1).alias("name"),
        (F.length(path) - F.length(F.regexp_replace(path, "/", ""))).cast("int").alias("depth"),
        "size",
        "is_file",
        "modified_at",
    )


def trash_path(directory: Column, name: Column, stamp: str, root: str = LAKE_ROOT) -> Column:
    """``{root}/{first}/Trash/{flat}_Trash_Time_{stamp}-{name}`` for a file in ``directory``.

    ``flat`` is the folder relative to ``root`` with ``/`` turned into ``_`` and outer underscores trimmed;
    ``first`` is its first segment.
    """
    prefix = root.rstrip("/") + "/"
    rel = F.when(directory.startswith(prefix), F.substring(directory, len(prefix) + 1, 1 << 30)).otherwise(directory)
    first = F.regexp_extract(rel, r"^([^/]*)", 1)
    flat = F.regexp_replace(F.regexp_replace(rel, "/", "_"), r"^_+|_+$", "")
    return F.concat(F.lit(prefix), first, F.lit("/Trash/"), flat, F.lit(f"_Trash_Time_{stamp}-"), name)


def supersede_targets(routes: DataFrame, root: str = LAKE_ROOT, target_col: str = "target") -> DataFrame:
    """Adds ``target_dir``: the absolute lake folder of each routed delivery's target path."""
    return routes.withColumn(
        "target_dir", F.concat(F.lit(root.rstrip("/") + "/"), parent_of(F.col(target_col)))
    )


def replaced_files(targets: DataFrame, listing: DataFrame, stamp: str, root: str = LAKE_ROOT) -> DataFrame:
    """Lake files a delivery replaces: files directly in its target folder ending in lower-case ``.csv``.

    An equi-join on the folder: each delivery meets only the entries of its own folder.
    """
    csv = listing.where(F.col("is_file") & F.col("name").endswith(".csv")).select(
        F.col("directory").alias("target_dir"),
        F.col("path").alias("replaced_path"),
        F.col("name").alias("replaced_name"),
    )
    out = targets.join(csv, "target_dir")
    return out.withColumn("trash_path", trash_path(F.col("target_dir"), F.col("replaced_name"), stamp, root))


def folder_contents(listing: DataFrame, folders: DataFrame | None = None) -> DataFrame:
    """Per folder: lower-case ``.csv`` files, other direct files and direct subfolders.

    Subfolders come from folder entries and from the paths of everything below them, however deep, since a
    listing of files alone never names a folder that holds only folders. Folders listed without content
    count as present. ``folders`` (a column ``folder``) limits the result.
    """
    direct = listing.select("path", "directory", "name", "is_file")
    # Each folder on the way to an entry, with the folder below it.
    parts = F.split("directory", "/")
    above = (
        listing.select("directory").distinct()
        .select(parts.alias("parts"), F.explode(F.sequence(F.lit(1), F.size(parts))).alias("depth"))
        .where(F.col("depth") < F.size("parts"))
        .select(
            F.array_join(F.slice("parts", F.lit(1), F.col("depth")), "/").alias("folder"),
            F.array_join(F.slice("parts", F.lit(1), F.col("depth") + 1), "/").alias("sub"),
        )
    )
    present = listing.where(~F.col("is_file")).select(F.col("path").alias("folder"), F.lit(None).cast("string").alias("sub"))
    below = direct.where(~F.col("is_file")).select(F.col("directory").alias("folder"), F.col("path").alias("sub"))
    subs = above.unionByName(below).unionByName(present)
    if folders is not None:
        wanted = folders.select("folder").distinct()
        direct = direct.join(wanted, direct["directory"] == wanted["folder"], "left_semi")
        subs = subs.join(wanted, "folder", "left_semi")
    files = direct.groupBy(F.col("directory").alias("folder")).agg(
        F.count_if(F.col("is_file") & F.col("name").endswith(".csv")).alias("csv_files"),
        F.count_if(F.col("is_file") & ~F.col("name").endswith(".csv")).alias("other_files"),
    )
    subs = subs.distinct().groupBy("folder").agg(F.count("sub").alias("subfolders"))
    return files.join(subs, "folder", "full").select(
        "folder",
        F.coalesce("csv_files", F.lit(0)).alias("csv_files"),
        F.coalesce("other_files", F.lit(0)).alias("other_files"),
        F.coalesce("subfolders", F.lit(0)).alias("subfolders"),
    )


def count_superseded(targets: DataFrame, listing: DataFrame) -> DataFrame:
    """Per target folder: deliveries routed there, CSV files replaced, entries kept, and whether it exists."""
    per_dir = targets.groupBy("target_dir").agg(F.count(F.lit(1)).alias("deliveries"))
    contents = folder_contents(listing, per_dir.select(F.col("target_dir").alias("folder"))).withColumnRenamed(
        "folder", "target_dir"
    )
    joined = per_dir.join(contents, "target_dir", "left")
    exists = F.col("csv_files").isNotNull()  # folders without an entry of any kind are absent
    return joined.select(
        "target_dir",
        "deliveries",
        exists.alias("folder_exists"),
        F.coalesce("csv_files", F.lit(0)).alias("replaced"),
        (F.coalesce("other_files", F.lit(0)) + F.coalesce("subfolders", F.lit(0))).alias("kept"),
    )
