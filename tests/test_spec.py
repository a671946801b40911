from dataclasses import replace

import pytest

from tableaudit import DNS_STORE, Side


def test_audit_order_pairs_live_and_archive_tables():
    assert DNS_STORE.tables == (
        *(
            "rrset",
            "exp_rrset",
            "rrsig",
            "exp_rrsig",
            "rr",
            "exp_rr",
            "dnskey",
            "exp_dnskey",
            "ds",
            "exp_ds",
        ),
        *("tlsa", "exp_tlsa", "rrset_exp_rel", "run_stats"),
        *("zone_stats", "key_stats", "nameserver_stats", "tlsa_stats", "zones"),
    )


def test_archived_sets_are_routed_to_archive_tables():
    assert DNS_STORE.archive.routes == {
        2: "exp_rr",
        6: "exp_rr",
        43: "exp_ds",
        48: "exp_dnskey",
        52: "exp_tlsa",
    }


def test_rejects_type_routed_to_multiple_tables():
    with pytest.raises(ValueError, match="more than one table"):
        Side("sets", "signatures", {"a": (1,), "b": (1, 2)})


def test_rejects_table_with_multiple_roles():
    with pytest.raises(ValueError, match="more than one part"):
        replace(DNS_STORE, gauge="rrset")
