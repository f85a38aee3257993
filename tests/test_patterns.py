from rawlake.functions.patterns import fraction_offset, spark_pattern


def test_week_year_becomes_year():
    assert spark_pattern("YYYYMMdd") == "yyyyMMdd"


def test_free_standing_fields_take_one_or_two_digits():
    assert spark_pattern("dd/MM/YYYY") == "d/M/yyyy"
    assert spark_pattern("YYYYMMdd HH.mm.ss") == "yyyyMMdd HH.mm.ss"


def test_offsets_and_quotes():
    assert spark_pattern("YYYY-MM-dd'T'HH:mm:ssZZ") == "yyyy-M-d'T'HH:mm:ssXXX"
    assert spark_pattern("HHmmZ") == "HHmmXX"


def test_packed_fraction_offset():
    assert fraction_offset("YYYYMMddHHmmssSSS") == 14
    assert fraction_offset("YYYY-MM-dd HH:mm:ss.SSS") is None
    assert fraction_offset("YYYYMMdd") is None


def test_week_based_letters_are_refused():
    import pytest

    with pytest.raises(ValueError):
        spark_pattern("xxxx-ww")
