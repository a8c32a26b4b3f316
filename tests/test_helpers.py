"""Small helpers: band slot grouping, run folders."""

from vitalstats.functions.layout import AGE_BANDS, SLOT_LABELS
from vitalstats.operators.rates import band_slots
from vitalstats.plans.workspace import run_folder, shared_folder


def test_band_slots_collect_unnamed_slots_under_the_default():
    groups = band_slots()
    assert groups["old-80+"] == ["1", "2", "22", "23", "24", "25", "26"]
    assert sorted(s for members in groups.values() for s in members) == sorted(SLOT_LABELS)
    assert "old-80+" not in band_slots(AGE_BANDS, None)
    assert band_slots({"all ages": SLOT_LABELS}, None) == {"all ages": list(SLOT_LABELS)}


def test_run_folders_are_new_each_time(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(shared_folder(spark) + "/vitalstats/job/")
