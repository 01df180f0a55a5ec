import pytest

from sendscope import Settings


def test_json_overrides_only_specified_settings():
    settings = Settings.from_json('{"intent_sources": ["fresh_vendor"]}')
    assert settings.known_sources[0] == "fresh_vendor"
    assert settings.industries == Settings().industries


def test_json_round_trip():
    assert Settings.from_json(Settings().to_json()).to_json() == Settings().to_json()


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('{"intent_source": []}', "Unknown settings: intent_source"),
        ('{"intent_sources": "vendor"}', "must be a list"),
        ('{"intent_sources": ["prospecting_platform_a"]}', "only one list"),
        ('{"industries": {"a": ["saas"], "b": ["saas"]}}', "only one list: saas"),
    ],
)
def test_invalid_settings_are_rejected(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings.from_json(text)
