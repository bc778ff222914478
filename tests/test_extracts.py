"""Every filter clause of the extraction queries, each with a row that only it decides.  All rows are made up for the tests."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from parity.operators.lookup import clean_lookup
from parity.plans import extracts as x

USER = ("id long, org_unit_id long, home_org_unit_id long, email_address string, first_name string, last_name string, role_id long, "
        "pay_code_id long, employment_status string, employment_type string, end_date string, created_date string")
GOOD = dict(org_unit_id=1, home_org_unit_id=None, email_address=" A@x ", first_name="Ann", last_name="Lee", role_id=1, pay_code_id=1,
            employment_status="active", employment_type="full_time", end_date=None, created_date="2020-01-01 00:00:00")
USERS = [  # (what differs from a user that qualifies, whether the user is extracted)
    ({}, True), ({"org_unit_id": 99}, False), ({"home_org_unit_id": 1}, False), ({"role_id": None}, False), ({"pay_code_id": None}, False),
    ({"employment_type": None}, False), ({"employment_type": "agency"}, False), ({"employment_type": "contractor"}, False),
    ({"employment_type": "Agency"}, True), ({"created_date": "2026-01-01 00:00:00"}, True), ({"created_date": "2026-01-01 00:00:01"}, False),
    ({"employment_status": "inactive"}, True), ({"employment_status": "Active"}, False), ({"employment_status": "active "}, False),
    ({"employment_status": None}, False), ({"employment_status": "terminated"}, False),
    ({"employment_status": "terminated", "end_date": "2025-01-01 00:00:00"}, False),
    ({"employment_status": "terminated", "end_date": "2025-01-01 00:00:01"}, True), ({"last_name": None}, True)]


@pytest.fixture
def tables(spark):
    def df(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    users = df(USER, *[{"id": i, **GOOD, **change} for i, (change, _) in enumerate(USERS)])
    for c in ("end_date", "created_date"):
        users = users.withColumn(c, users[c].cast("timestamp"))
    return SimpleNamespace(
        app_user=users,
        org_unit=df("id long, group_id long, name string, short_code string, time_zone string, external_ref_id string, "
                    "is_disabled boolean, is_demo boolean, is_archived boolean",
                    (1, 10, " Quay ", None, "UTC", "x", False, False, False), (2, 10, "b", "b", "b", "b", True, False, False),
                    (3, 10, "c", "c", "c", "c", False, True, False), (4, 11, "d", "d", "d", "d", False, False, True),
                    (5, 11, "e", "e", "e", "e", None, False, False)),
        unit_entry=df("entry_id long, org_unit_id long, kind string, name string",
                      (1, 1, "department", "Default"), (2, 2, "department", "All Locations"), (3, 1, "department", "default"), (4, 99, "department", "Lost"),
                      (5, 1, "time_off_reason", "  Sick\t"), (6, 2, "time_off_reason", "Sick\t "), (7, 1, "time_off_reason", "old - DO NOT Use"),
                      (8, 1, "feature_flag", "shift_swap"), (9, 1, "feature_flag", "shift_swap"), (10, None, "feature_flag", "chat")),
        integration_mapping=df("id long, group_id long, org_unit_id long, mapping_type_id int, vendor_code string, internal_code string",
                               (1, 10, 1, 19, "EX", " 2 "), (2, 10, 1, 19, "A", "2.0"), (3, 10, 1, 19, "B", None), (4, 10, 1, 18, "C", "1"),
                               (5, 10, None, 19, "D", "1"), (6, 10, 1, 19, "E", "-1"), (7, 10, 1, 19, "F", "99999999999")),
        person=df("person_id string, email string, first_name string, last_name string", ("p", "P@x", "Ann", None), ("q", None, "Bo", "Ek"), ("r", "r", "r", "r")),
        person_site_map=df("person_id string, home_site_id string, group_id string, external_id string",
                           ("p", "s1", "c", "1"), ("p", "s1", "c", "1"), ("p", "s1", "c", "2"), ("q", "d1", "c", "3"), ("q", None, "c", "3"), ("z", "s1", "c", "4")),
        org_group=df("group_id string, name string, group_type string", ("c", "Co", "Company"), ("s1", "Batch1_Quay", "Site"), ("s2", "low", "site"),
                     ("d1", "Dept", "Department"), ("d2", "Dept", "Department")),
        org_group_map=df("group_id string, related_group_id string, relationship_type_id int, deactivation_date string",
                         ("c", "s1", 1, "2020-01-01"), ("c", "s1", 1, None), ("c", "s1", 9, None), ("c", "s2", 1, None), ("s1", "s1", 1, None),
                         ("c", "d1", 2, None), ("c", "d2", 2, None), ("c", "d1", 2, "2020-01-01"), ("c", "d1", 9, None), ("x", "d1", 2, "2020-01-01")),
        building=df("location_id string, site_id string, name string, abbreviation string, time_zone string, location_type string, street string, "
                    "city string, state string, zip string, phone_number string",
                    ("b1", "s1", "Hall", "H", None, "Building", "1 Rd", "Ayr", "AA", "007", None), ("b2", "s1", "P", "P", "P", "Parking", "P", "P", "P", "P", "P"),
                    ("b3", "s1", "l", "l", "l", "building", "l", "l", "l", "l", "l")),
        group_setting=df("setting_id string, group_id string, kind string, code string, value int, enabled boolean",
                         ("1", "s1", "feature_flag", "guid", None, None), ("2", "s2", "feature_flag", "GUID", None, True), ("3", "c", "time_off_reason", "Sick", None, False),
                         ("4", "s1", "flsa_code", "EX", 1, None)),
        lookup=clean_lookup(df("seq long, entity string, source_id string, destination_id string", (2, "feature", "shift_swap", "late"),
                               (1, " feature", "shift_swap ", " guid"), (0, "unit", "shift_swap", "other"))))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_employees(tables):
    got = {r.employee_id: r for r in x.employees_origin(tables).collect()}
    assert sorted(got) == [i for i, (_, kept) in enumerate(USERS) if kept]
    assert tuple(got[0]) == (1, " A@x ", "Ann Lee", 0, 1, "employee") and got[len(USERS) - 1].full_name is None
    assert rows(x.employees_origin(tables, org_unit_ids=[1, None], excluded_user_ids=[0, None]).select("employee_id"))[0] != (0,)
    assert rows(x.employees_origin(tables, org_unit_ids=[2])) == []
    assert rows(x.employees_destination(tables)) == [("s1", "P@x", "Ann ", "p", 1)] * 2


def test_departments(tables):
    assert rows(x.departments_origin(tables)) == [(10, n, 1, "unit", "origin_group_id,dept_name") for n in ("Campus-Wide", "default")]
    assert rows(x.departments_destination(tables)) == [("c", "Dept", "unit", 1)]


def test_sites(tables):
    assert rows(x.sites_origin(tables)) == [(10, 1, " Quay ", None, "UTC", "x")]
    # One row per link of the company, ended or not; other kinds of links, sites and buildings give none.
    assert rows(x.sites_destination(tables)) == [("s1", "Batch1_Quay", "Hall", "H", None, "1 Rd", "Ayr", "AA", "007", None)] * 2


def test_feature_flags(tables):
    assert rows(x.feature_flags_origin(tables)) == [(1, "shift_swap")] * 2
    assert rows(x.feature_flags_destination(tables)) == [("s1", None)]


def test_flsa_codes(tables):
    assert rows(x.flsa_codes_origin(tables)) == sorted(
        [(10, 1, "EX", 1), (10, 1, "A", None), (10, 1, "B", None), (10, 1, "E", -2), (10, 1, "F", None)], key=repr)
    assert [r[0] for r in rows(x.flsa_code_quarantine(tables))] == [2, 3, 7]
    assert rows(x.flsa_codes_destination(tables)) == [("4", "s1", "EX", 1)]


def test_time_off_reasons(tables):
    assert rows(x.time_off_reasons_origin(tables)) == [("Sick\t", 10, True)]
    assert rows(x.time_off_reasons_destination(tables)) == [("c", "Sick", False)]
