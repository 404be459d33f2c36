"""Fleet inventory: server list, settings, replica nodes, host properties
and third-party product detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import fold

PROPERTY_NAMES = (
    "MachineName", "ServerName", "InstanceName", "HostPlatform", "Edition", "ProductVersion",
    "ProductLevel", "Collation", "IsClustered", "IsHadrEnabled", "IsIntegratedSecurityOnly",
    "ProcessorCount", "CPUName", "PhysicalMemoryKB", "SqlServiceAccount", "AgentServiceAccount",
    "Manufacturer", "Model", "StartTime", "OSName",
)


def host_of(server_col: str = "server"):
    """Host name: the text before the first backslash of the server name."""
    return F.split_part(F.col(server_col), F.lit("\\"), F.lit(1))


def property_table(server_properties: DataFrame, names: Sequence[str] = PROPERTY_NAMES) -> DataFrame:
    """One row per server with one column per property (pivot on a fixed
    key list, so no extra job discovers the keys)."""
    single = server_properties.filter(F.col("name") != "InstalledInstances")
    return single.groupBy("server").pivot("name", list(names)).agg(F.max("value"))


def version_code(product_version: str = "ProductVersion"):
    """Major and minor version as one number: 10.50 -> 1050, 16.0 -> 1600."""
    v = F.col(product_version)
    major = F.split_part(v, F.lit("."), F.lit(1)).try_cast("int")
    minor = F.split_part(v, F.lit("."), F.lit(2)).try_cast("int")
    return major * 100 + minor


def machine_settings(server_properties: DataFrame) -> DataFrame:
    """One row per server: host, platform, memory, processors, service
    accounts, authentication mode, version and related property values,
    plus the number of instances installed on the host."""
    props = property_table(server_properties)
    instances = (server_properties.filter(F.col("name") == "InstalledInstances")
                 .groupBy("server").agg(F.count_distinct("value").alias("instance_count")))
    auth = F.when(F.col("IsIntegratedSecurityOnly") == "1", F.lit("Windows Authentication")) \
        .when(F.col("IsIntegratedSecurityOnly") == "0", F.lit("Windows and SQL Server Authentication"))
    return props.join(instances, "server", "left").select(
        "server", host_of().alias("host"),
        F.col("MachineName").alias("machine_name"), F.col("ServerName").alias("server_name"),
        F.col("InstanceName").alias("instance_name"),
        F.col("HostPlatform").alias("platform"),
        F.col("ProcessorCount").try_cast("int").alias("cpu_count"), F.col("CPUName").alias("cpu_name"),
        (F.col("PhysicalMemoryKB").try_cast("long") / 1024).cast("long").alias("memory_mb"),
        F.col("SqlServiceAccount").alias("sql_service_account"),
        F.col("AgentServiceAccount").alias("agent_service_account"),
        auth.alias("authentication"), F.col("Edition").alias("edition"),
        F.col("ProductVersion").alias("product_version"), version_code().alias("version_code"),
        F.col("ProductLevel").alias("product_level"), F.col("Collation").alias("collation"),
        F.concat_ws(" ", "Manufacturer", "Model").alias("machine_model"),
        F.col("StartTime").try_cast("timestamp_ntz").alias("start_time"),
        F.coalesce(F.col("instance_count"), F.lit(0)).alias("instance_count"),
        F.col("OSName").alias("os_name"))


def cluster_nodes(replicas: DataFrame, server_properties: DataFrame) -> DataFrame:
    """Distinct replica names of servers with high availability enabled."""
    hadr = server_properties.filter((F.col("name") == "IsHadrEnabled") & (F.col("value") == "1")).select("server")
    return (replicas.join(hadr, "server", "left_semi")
            .select("server", F.col("replica_server_name").alias("node")).distinct())


def format_bytes(col):
    """Whole 1024-based units: '953 MB', '256 GB', '2 TB'."""
    units = [(1024 ** 4, "TB"), (1024 ** 3, "GB"), (1024 ** 2, "MB"), (1024, "KB")]
    expr = None
    for size, unit in units:
        text = F.concat((col / F.lit(size)).cast("long").cast("string"), F.lit(" " + unit))
        expr = F.when(col >= size, text) if expr is None else expr.when(col >= size, text)
    return expr.otherwise(F.concat(col.cast("string"), F.lit(" B")))


def format_ghz(mhz_col):
    """MHz as GHz truncated to two places: 2600 -> '2.60 GHz'."""
    return F.format_string("%.2f GHz", F.floor(mhz_col / F.lit(10)) / F.lit(100))


def node_properties(server_properties: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Per host node: Memory, OS Version, CPU Type, CurrentClockSpeed and
    NumberOfCores as report text (one row per node and property).

    Hosts are the replica nodes when ``nodes`` is given, else every host.
    The clock speed is read from the processor name (``@ 3.00GHz``).
    """
    props = property_table(server_properties).withColumn("node", host_of())
    per_host = props.groupBy("node").agg(
        F.max(F.col("PhysicalMemoryKB").try_cast("long")).alias("memory_kb"),
        F.max("OSName").alias("os"), F.max("CPUName").alias("cpu"),
        F.max(F.col("ProcessorCount").try_cast("int")).alias("cores"))
    if nodes is not None:
        wanted = nodes.select(F.split_part(F.col("node"), F.lit("\\"), F.lit(1)).alias("node")).distinct()
        per_host = per_host.join(wanted, "node", "left_semi")
    ghz = F.regexp_extract(F.col("cpu"), r"@\s*([0-9.]+)\s*GHz", 1).try_cast("double")
    rows = per_host.select(
        "node",
        F.array(
            F.struct(F.lit("Memory").alias("property"), format_bytes(F.col("memory_kb") * 1024).alias("value")),
            F.struct(F.lit("OS Version").alias("property"), F.col("os").alias("value")),
            F.struct(F.lit("CurrentClockSpeed").alias("property"),
                     format_ghz(F.round(ghz * 1000)).alias("value")),
            F.struct(F.lit("CPU Type").alias("property"), F.col("cpu").alias("value")),
            F.struct(F.lit("NumberOfCores").alias("property"), F.col("cores").cast("string").alias("value")),
        ).alias("p"))
    return (rows.select("node", F.inline("p")).filter(F.col("value").isNotNull()))


# Database names that identify a BizTalk installation (11 names).
BIZTALK_DATABASES = (
    "BizTalkMsgBoxDB", "BizTalkRuleEngineDb", "SSODB", "BizTalkHWSDb", "BizTalkEDIDb", "BAMArchive",
    "BAMStarSchema", "BAMPrimaryImport", "BizTalkMgmtDb", "BizTalkAnalysisDb", "BizTalkTPMDb",
)
# Team Foundation Server databases recognised by name when online (3 names).
TFS_DATABASES = ("TFS_Configuration", "TFS_Warehouse", "TFS_Analysis")
SHAREPOINT_ROLES = ("SPDataAccess", "SPReadOnly")
TFS_ROLE = "TfsWarehouseDataReader"
CRM_CONFIG_DB = "MSCRM_CONFIG"
TFS_CONFIG_DB = "Tfs_Configuration"


def database_products(databases: DataFrame, database_principals: DataFrame | None = None,
                      product_catalog: DataFrame | None = None) -> DataFrame:
    """Per user database, flags for BizTalk, CRM Dynamics, SharePoint and
    TFS from database names, role membership and product catalogs.

    Role evidence needs ``database_principals`` (database_name, name, type);
    listed CRM organisations and TFS collections need ``product_catalog``
    (product, database_name). Without them only name evidence counts.
    """
    dbs = databases.select("server", "name", "state", "database_id", fold(F.col("name")).alias("k"))
    def servers_with(db_name: str) -> DataFrame:
        return dbs.filter(F.col("k") == db_name.lower()).select("server").distinct()

    crm_on, tfs_on = servers_with(CRM_CONFIG_DB), servers_with(TFS_CONFIG_DB)
    evidence = [
        dbs.filter(F.col("name").isin(list(BIZTALK_DATABASES))).select("server", "k", F.lit("biztalk").alias("p")),
        dbs.join(crm_on, "server", "left_semi")
           .filter((F.col("k") == CRM_CONFIG_DB.lower()) | F.col("k").endswith("_mscrm"))
           .select("server", "k", F.lit("crm").alias("p")),
        dbs.join(tfs_on, "server", "left_semi")
           .filter(F.col("name").isin(list(TFS_DATABASES)) & (F.col("state") == 0))
           .select("server", "k", F.lit("tfs").alias("p")),
    ]
    if database_principals is not None:
        roles = database_principals.filter(F.col("type") == "R")
        evidence.append(roles.filter(F.col("name").isin(list(SHAREPOINT_ROLES)))
                        .select("server", fold(F.col("database_name")).alias("k"), F.lit("sharepoint").alias("p")))
        evidence.append(roles.filter(F.col("name") == TFS_ROLE).join(tfs_on, "server", "left_semi")
                        .select("server", fold(F.col("database_name")).alias("k"), F.lit("tfs").alias("p")))
    if product_catalog is not None:
        cat = product_catalog.select("server", fold(F.col("database_name")).alias("k"),
                                     F.lower(F.col("product")).alias("p"))
        evidence.append(cat.filter(F.col("p") == "crm").join(crm_on, "server", "left_semi"))
        evidence.append(cat.filter(F.col("p") == "tfs").join(tfs_on, "server", "left_semi"))
    found = evidence[0]
    for part in evidence[1:]:
        found = found.unionByName(part)
    flags = found.distinct().groupBy("server", "k").agg(
        *[F.bool_or(F.col("p") == p).alias(f"is_{p}") for p in ("biztalk", "crm", "sharepoint", "tfs")])
    return (dbs.filter(F.col("database_id") > 4).join(flags, ["server", "k"], "left")
            .select("server", F.col("name").alias("database_name"),
                    *[F.coalesce(F.col(f"is_{p}"), F.lit(False)).alias(f"is_{p}")
                      for p in ("biztalk", "crm", "sharepoint", "tfs")]))


CRM_LOGIN = "MSCRMSqlLogin"
SOFTWARE_LABELS = (("SharePoint", "is_sharepoint"), ("BizTalk", "is_biztalk"),
                   ("CRMDynamics", "is_crm"), ("TFS", "is_tfs"))


def software_detection(products: DataFrame, server_principals: DataFrame, servers: DataFrame) -> DataFrame:
    """Exactly four rows per server: SharePoint, BizTalk, CRMDynamics, TFS
    and whether each was found; the CRM service login also counts."""
    per_server = products.groupBy("server").agg(
        *[F.bool_or(c).alias(c) for _, c in SOFTWARE_LABELS])
    crm_login = server_principals.filter(F.col("name") == CRM_LOGIN).select("server").distinct() \
        .withColumn("crm_login", F.lit(True))
    base = (servers.select("server").distinct().join(per_server, "server", "left")
            .join(crm_login, "server", "left"))
    stacked = base.select("server", F.inline(F.array(*[
        F.struct(F.lit(label).alias("software"),
                 (F.coalesce(F.col(c), F.lit(False))
                  | (F.coalesce(F.col("crm_login"), F.lit(False)) if c == "is_crm" else F.lit(False)))
                 .alias("status"))
        for label, c in SOFTWARE_LABELS])))
    return stacked


def database_info(databases: DataFrame, server_principals: DataFrame, products: DataFrame,
                  log_fragments: DataFrame | None = None) -> DataFrame:
    """One row per user database (id > 4): ten settings, the number of
    virtual log files (NULL without ``log_fragments``), the owner's login
    name (else the hex id) and the four product flags."""
    dbs = databases.filter(F.col("database_id") > 4)
    owners = server_principals.select("server", F.lower(F.col("sid")).alias("owner_key"),
                                      F.col("name").alias("owner_name")) \
        .groupBy("server", "owner_key").agg(F.min("owner_name").alias("owner_name"))
    out = dbs.withColumn("owner_key", F.lower(F.col("owner_sid"))).join(owners, ["server", "owner_key"], "left")
    if log_fragments is not None:
        vlf = log_fragments.groupBy("server", "database_id").agg(F.count(F.lit(1)).alias("vlf_count"))
        out = out.join(vlf, ["server", "database_id"], "left")
    else:
        out = out.withColumn("vlf_count", F.lit(None).cast("long"))
    flags = products.withColumnRenamed("database_name", "name")
    return out.join(flags, ["server", "name"], "left").select(
        "server", "name", "recovery_model_desc", "is_read_only", "is_auto_close_on", "is_auto_shrink_on",
        "collation_name", "state_desc", "is_auto_create_stats_on", "is_auto_update_stats_on",
        "compatibility_level", "page_verify_option_desc", "vlf_count",
        F.coalesce(F.col("owner_name"), F.lower(F.col("owner_sid"))).alias("owner"),
        "is_biztalk", "is_crm", "is_sharepoint", "is_tfs")


def server_inventory(server_lists: DataFrame, server_properties: DataFrame) -> DataFrame:
    """Each configured server of the collector's server list, with host,
    instance, port, catalog, authentication, platform and version code.

    The list is JSON ``{"defaultConnectionString": ..., "Servers":
    [{"connectionString": ...}]}``; each entry is resolved against the
    default only. Credentials are never output.
    """
    def keyed(text):
        """A connection string as a map; its keys count in any letter case."""
        return F.transform_keys(F.str_to_map(text, F.lit(";"), F.lit("=")), lambda k, _: F.lower(F.trim(k)))

    parsed = server_lists.select(
        "collector_host",
        F.from_json("json", "defaultConnectionString STRING, Servers ARRAY<STRUCT<connectionString: STRING>>")
        .alias("j"))
    entries = parsed.select(
        "collector_host",
        keyed(F.col("j.defaultConnectionString")).alias("dflt"),
        F.explode("j.Servers").alias("s"))
    kv = entries.select(
        "collector_host", "dflt",
        keyed(F.col("s.connectionString")).alias("conn"))

    def get(key):
        return F.coalesce(F.trim(F.try_element_at("conn", F.lit(key.lower()))), F.trim(F.try_element_at("dflt", F.lit(key.lower()))))

    source = F.trim(F.try_element_at("conn", F.lit("data source")))
    address = F.split_part(source, F.lit(","), F.lit(1))
    host = F.split_part(address, F.lit("\\"), F.lit(1))
    host = F.when(host == ".", F.col("collector_host")).otherwise(host)
    instance = F.nullif(F.split_part(address, F.lit("\\"), F.lit(2)), F.lit(""))
    port = F.nullif(F.split_part(source, F.lit(","), F.lit(2)), F.lit("")).try_cast("int")
    has_user = F.try_element_at("conn", F.lit("user id")).isNotNull() & \
        F.try_element_at("conn", F.lit("password")).isNotNull()
    integrated = F.lower(F.coalesce(F.trim(F.try_element_at("dflt", F.lit("integrated security"))), F.lit("false")))
    auth = F.when(has_user, F.lit("SQL")).when(integrated.isin("true", "sspi", "yes"), F.lit("Windows")) \
        .otherwise(F.lit("SQL"))
    listed = kv.select(
        F.when(instance.isNotNull(), F.concat_ws("\\", host, instance)).otherwise(host).alias("listed"),
        host.alias("host"), instance.alias("instance"), port.alias("port"),
        get("Initial Catalog").alias("catalog"), auth.alias("auth_mode"))
    props = property_table(server_properties, ["HostPlatform", "ProductVersion"]).select(
        "server", (F.col("HostPlatform") == "Linux").alias("is_linux"), version_code().alias("version_code"))
    # names match in any letter case; the stored spelling is returned, so that results join to other tables
    return listed.join(props, F.lower("listed") == F.lower("server"), "left").select(
        F.coalesce("server", "listed").alias("server"), "host", "instance", "port", "catalog", "auth_mode",
        "is_linux", "version_code")


def configuration_drift(configurations: DataFrame) -> DataFrame:
    """Settings that run with another value than on most servers, or whose
    change still waits to take effect. Equally common values: the smallest counts."""
    values = configurations.groupBy("name", "value_in_use").agg(F.count(F.lit(1)).alias("servers"))
    usual = values.groupBy("name").agg(F.max(F.struct("servers", (-F.col("value_in_use").cast("decimal(20,0)")).alias("least"),
                                                      "value_in_use")).alias("usual"))
    pending = F.col("value") != F.col("value_in_use")
    return configurations.join(usual, "name").filter((F.col("value_in_use") != F.col("usual.value_in_use")) | pending).select(
        "server", "name", F.col("value").alias("config_value"), F.col("value_in_use").alias("run_value"),
        F.col("usual.value_in_use").alias("usual_value"), F.col("usual.servers").alias("usual_servers"), pending.alias("is_pending"))
