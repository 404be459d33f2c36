"""Login and user audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import fold, quote_name


def missing_default_database(server_principals: DataFrame, databases: DataFrame) -> DataFrame:
    """Logins whose default database no longer exists on their server
    (names compared ignoring case and trailing blanks; NULL defaults are not
    reported)."""
    logins = server_principals.filter(F.col("default_database_name").isNotNull()).withColumn(
        "db_key", fold(F.col("default_database_name")))
    names = databases.select("server", fold(F.col("name")).alias("db_key"))
    missing = logins.join(names, ["server", "db_key"], "left_anti")
    msg = F.concat(F.replace(F.col("type_desc"), F.lit("_"), F.lit(" ")), F.lit(" - "), F.col("name"),
                   F.lit(" has default database "), quote_name(F.col("default_database_name")),
                   F.lit(", which no longer exists on this server."))
    return missing.select("server", F.col("name").alias("login_name"), F.col("type_desc").alias("login_type"),
                          F.col("default_database_name").alias("default_database"), msg.alias("msg"))


def _major_version(server_properties: DataFrame) -> DataFrame:
    version = server_properties.filter(F.col("name") == "ProductVersion").select(
        "server", F.split_part(F.col("value"), F.lit("."), F.lit(1)).try_cast("int").alias("major"))
    return version.groupBy("server").agg(F.max("major").alias("major"))


def orphaned_users(database_principals: DataFrame, server_principals: DataFrame,
                   server_properties: DataFrame) -> DataFrame:
    """Database users whose security id matches no login although a login of
    the same name exists (except ``public``). From major version 10 only
    users authenticated by the instance count."""
    users = (database_principals.filter(F.col("name") != "public")
             .join(_major_version(server_properties), "server", "left")
             .filter(F.col("major").isNull() | (F.col("major") < 10)
                     | (F.col("authentication_type_desc") == "INSTANCE")))
    logins = server_principals.select("server", "sid", "name")
    by_sid = users.join(logins.select("server", "sid"), ["server", "sid"], "left_anti") \
        .withColumn("k", fold(F.col("name")))
    named = by_sid.join(logins.select("server", F.col("name").alias("login_name"), fold(F.col("name")).alias("k")),
                        ["server", "k"])
    text = F.concat(F.lit("User "), quote_name(F.col("name")), F.lit(" in database "),
                    quote_name(F.col("database_name")),
                    F.lit(" does not match the security id of login "), quote_name(F.col("login_name")))
    return named.select("server", "login_name", "database_name", text.alias("text"))


EXEMPT_WINDOWS_LOGINS = ("NT Service\\MSSQLSERVER",)


def logins_not_in_directory(server_principals: DataFrame, directory_accounts: DataFrame,
                            exempt=EXEMPT_WINDOWS_LOGINS) -> DataFrame:
    """Windows logins and groups whose security id is missing from the
    directory export."""
    windows = server_principals.filter(F.col("type").isin("U", "G") & ~F.col("name").isin(list(exempt)))
    known = directory_accounts.select(F.lower(F.col("sid")).alias("k")).distinct()
    return (windows.join(known, F.lower(windows.sid) == known.k, "left_anti")
            .select("server", F.col("name").alias("login_name"), "sid"))


def _sql_logins(server_principals: DataFrame, server_properties: DataFrame) -> DataFrame:
    integrated = server_properties.filter(
        (F.col("name") == "IsIntegratedSecurityOnly") & (F.col("value") == "1")).select("server")
    return (server_principals
            .filter((F.col("type") == "S") & (F.col("principal_id") > 10) & ~F.col("is_disabled"))
            .join(integrated, "server", "left_anti")
            .select("server", "name", "sid"))


def replica_sid_mismatch(server_principals: DataFrame, server_properties: DataFrame,
                         nodes: DataFrame) -> DataFrame:
    """Enabled SQL logins present on two replicas of one group with
    different security ids; one row from each side. A login absent from the
    other replica is not reported."""
    logins = _sql_logins(server_principals, server_properties)
    edges = nodes.filter(F.col("node") != F.col("server")).select("server", "node").distinct()
    mine = edges.join(logins, "server")
    theirs = logins.select(F.col("server").alias("node"), "name", F.col("sid").alias("other_sid"))
    pairs = mine.join(theirs, ["node", "name"]).filter(F.col("sid") != F.col("other_sid"))
    text = F.concat(F.lit("Login "), quote_name(F.col("name")), F.lit(" has security id "), F.col("sid"),
                    F.lit(" here but "), F.col("other_sid"), F.lit(" on "), F.col("node"))
    return pairs.select("server", F.col("name").alias("login_name"), F.col("node").alias("other_server"),
                        text.alias("text"))
