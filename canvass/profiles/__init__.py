"""Site-specific configuration: labels, URL layout and manually maintained rewrite rules."""

from canvass.profiles.profile import (
    DEFAULT,
    Labels,
    Measures,
    Profile,
    ProfileError,
    Rule,
    Rulebook,
    RulesChangedError,
    Site,
    Vocabulary,
)

__all__ = [
    "DEFAULT",
    "Labels",
    "Measures",
    "Profile",
    "ProfileError",
    "Rule",
    "Rulebook",
    "RulesChangedError",
    "Site",
    "Vocabulary",
]
