"""Values of the storage, account and event checks on small rows (all of them invented for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from fleetscope.operators import accounts, events, storage, workload
from fleetscope.schemas import EXTRA_TABLES, TABLES

AS_OF = dt.datetime(2024, 1, 31)


@pytest.fixture
def table(spark):
    """Builds a table from rows that name only the columns they need."""
    return lambda name, *rows: spark.createDataFrame(list(rows), TABLES.get(name) or EXTRA_TABLES[name])


def database(number, name, server="s", state=0):
    return {"server": server, "database_id": number, "name": name, "state": state}


def test_heap_tables(table):
    gigabyte = 1024 * 1024 // 8  # in pages
    heaps = {  # object id: database, rows of each partition, total and used pages of each, type, shipped
        1: (5, [100, 50], (gigabyte, gigabyte // 2), "U", False),
        2: (5, [9000], (10, 10), "U", False),         # rounds to 0.00 GB
        3: (5, [7], (gigabyte, 0), "U", True),        # shipped with the server
        4: (5, [7], (gigabyte, 0), "V", False),       # no table
        5: (1, [7], (gigabyte, 0), "U", False),       # in a system database
        6: (6, [7], (gigabyte, 0), "U", False),       # in a database of the report server
        7: (5, [900], (gigabyte, gigabyte), "U", False),
    }
    own = [({"server": "s", "database_id": d, "object_id": o}, o, *rest) for o, (d, *rest) in heaps.items()]
    clustered = {"server": "s", "database_id": 5, "object_id": 8}
    found = workload.heap_tables(
        table("indexes", *[key | {"index_id": 0} for key, *_ in own], clustered | {"index_id": 1}),
        table("objects", *[key | {"schema_name": "dbo", "name": f"t{o}", "type": kind, "is_ms_shipped": shipped}
                           for key, o, _, _, kind, shipped in own],
              clustered | {"schema_name": "dbo", "name": "t8", "type": "U", "is_ms_shipped": False}),
        table("partitions", *[key | {"index_id": 0, "partition_id": 10 * o + k, "row_count": n}
                              for key, o, rows, *_ in own for k, n in enumerate(rows)],
              clustered | {"index_id": 1, "partition_id": 80, "row_count": 5}),
        table("allocation_units", *[{"server": "s", "database_id": key["database_id"], "container_id": 10 * o + k,
                                     "total_pages": pages[0], "used_pages": pages[1]}
                                    for key, o, rows, pages, *_ in own for k in range(len(rows))]),
        table("databases", database(1, "master"), database(5, "shop"), database(6, "reportserver")))
    assert [tuple(r) for r in found.collect()] == [
        ("s", "shop", "dbo", "t7", 900, Decimal("1.00"), Decimal("1.00"), Decimal("0.00")),
        ("s", "shop", "dbo", "t1", 150, Decimal("2.00"), Decimal("1.00"), Decimal("1.00"))]


def test_corruption_issues(table):
    page = {"server": "s", "database_id": 5, "file_id": 1, "error_count": 3}
    recent = AS_OF - dt.timedelta(days=2)
    found = storage.corruption_issues(
        table("suspect_pages", page | {"page_id": 10, "event_type": 2, "last_update_date": recent},
              page | {"page_id": 11, "event_type": 6, "last_update_date": recent},
              page | {"page_id": 12, "event_type": 3, "last_update_date": AS_OF - dt.timedelta(days=9)}),
        table("databases", database(5, "shop"), database(5, "other", server="t")),
        table("master_files", {"server": "s", "database_id": 5, "file_id": 1, "physical_name": "D:\\shop.mdf"},
              {"server": "s", "database_id": 5, "file_id": 2, "physical_name": "D:\\shop.ldf"}), AS_OF)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("s", "shop", 1, "D:\\shop.mdf", 10, "Bad checksum", 3, recent),
        ("s", "shop", 1, "D:\\shop.mdf", 11, None, 3, recent)]


def test_last_checkdb(table):
    def field(number, value, name="dbi_dbccLastKnownGood"):
        return {"server": "s", "database_id": number, "field": name, "value": value}

    found = storage.last_checkdb(
        table("boot_page_fields", field(5, "2024-01-05 03:00:00.000"), field(5, "1900-01-01 00:00:00.000"),
              field(5, "2024-01-09 00:00:00.000", "dbi_createDate"), field(2, "2024-01-05 03:00:00.000"),
              field(6, "2024-01-05 03:00:00.000")),
        table("databases", database(5, "shop"), database(2, "tempdb"), database(6, "offline", state=6)))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("s", "shop", dt.datetime(1900, 1, 1), 1), ("s", "shop", dt.datetime(2024, 1, 5, 3), 2)]


def test_sequence_exhaustion(table):
    def sequence(server, name, value, number=5):
        return {"server": server, "database_id": number, "name": name, "type_name": "int",
                "current_value": Decimal(value), "maximum_value": Decimal(2000)}

    found = storage.sequence_exhaustion(
        table("sequences", sequence("s", "orders", 1900), sequence("s", "edge", 1600), sequence("s", "system", 1900, 4),
              sequence("old", "orders", 1900)),
        table("databases", database(5, "shop"), database(4, "msdb"), database(5, "shop", server="old")),
        table("server_properties", {"server": "s", "name": "ProductVersion", "value": "11.0.2100.60"},
              {"server": "old", "name": "ProductVersion", "value": "10.50.1600.1"}))
    assert [tuple(r) for r in found.collect()] == [
        ("s", "MaxSequence", "shop", 95.0, "orders (int) has reached 95.00%")]


def test_orphaned_files(table):
    files = {"E:\\data\\old.mdf": 10, "E:\\data\\big.LDF": 900, "E:\\data\\used.mdf": 50, "E:\\data\\notes.txt": 5,
             "C:\\data\\a.mdf": 5, "E:\\$Recycle.Bin\\a.mdf": 5, "E:\\sql\\Binn\\Template\\master.mdf": 5}
    written = AS_OF - dt.timedelta(days=40)
    rows = [{"host": "one", "os_file": f, "dt_modified": written, "size_mb": n} for f, n in files.items()]
    rows += [{"host": h, "os_file": "E:\\lost.mdf", "dt_modified": written, "size_mb": 1} for h in ("two", "linux")]
    platforms = {"one": "Windows", "two\\a": "Windows", "two\\b": "Windows", "linux": "Linux"}
    found = storage.orphaned_files(
        table("os_files", *rows),
        table("master_files", {"server": "one", "physical_name": "e:\\\\data\\\\USED.mdf"}),
        table("server_properties", *[{"server": s, "name": "HostPlatform", "value": p} for s, p in platforms.items()]), AS_OF)
    assert [tuple(r) for r in found.collect()] == [
        ("one", "E:\\data\\big.LDF", written, 900, 40), ("one", "E:\\data\\old.mdf", written, 10, 40)]


def login(number, name, sid, kind):
    return {"server": "s", "principal_id": number, "name": name, "sid": sid, "type": kind}


def test_logins_not_in_directory(table):
    found = accounts.logins_not_in_directory(
        table("server_principals", login(11, "CORP\\ann", "0xAB", "U"), login(12, "CORP\\gone", "0xCD", "U"),
              login(13, "CORP\\old group", "0xEF", "G"), login(14, "app", "0x01", "S"),
              login(15, "NT Service\\MSSQLSERVER", "0x02", "U")),
        table("directory_accounts", {"sid": "0xab", "account_name": "ann"}))
    assert sorted(tuple(r) for r in found.collect()) == [("s", "CORP\\gone", "0xCD"), ("s", "CORP\\old group", "0xEF")]


def test_orphaned_users(table):
    def user(name, sid, authentication="INSTANCE"):
        return {"server": "s", "database_name": "shop", "name": name, "sid": sid, "authentication_type_desc": authentication}

    found = accounts.orphaned_users(
        table("database_principals", user("APP", "0x99"), user("web", "0x02"), user("nobody", "0x98"),
              user("public", "0x97"), user("batch", "0x96", "DATABASE")),
        table("server_principals", login(11, "app", "0x01", "S"), login(12, "web", "0x02", "S"),
              login(13, "public", "0x03", "S"), login(14, "batch", "0x04", "S")),
        table("server_properties", {"server": "s", "name": "ProductVersion", "value": "15.0.1"}))
    assert [(r.login_name, r.database_name) for r in found.collect()] == [("app", "shop")]


def test_os_event_search(table):
    week = AS_OF - dt.timedelta(days=7)

    def event(number, level=2, at=AS_OF, log="System", source="MSSQLSERVER"):
        return {"host": "h", "record_id": number, "level": level, "time_generated": at, "log_name": log, "source": source}

    stored = table("os_events", event(1), event(1), event(2, at=week), event(3, at=week - dt.timedelta(seconds=1)),
                   event(4, level=4), event(5, level=1, source="Microsoft-Windows-FailoverClustering"),
                   event(6, log="Security"), event(7, source="Disk"), event(8, level=3, log="Application"))

    def search(**choice):
        return sorted(r.record_id for r in events.os_event_search(stored, AS_OF, **choice).collect())

    assert search() == [1, 2, 5, 8]
    assert search(level="C") == search(level=1) == [5]
    assert search(level="Information") == search(level="4") == [4]
    assert search(level=9) == []
    assert search(after=week - dt.timedelta(days=1), before=week) == [2, 3]
    assert search(logs=["Security"]) == [6]
    assert search(providers=["disk"]) == [7]
    with pytest.raises(ValueError):
        search(level="loud")
