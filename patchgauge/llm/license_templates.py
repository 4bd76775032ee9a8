"""Default templates for the license scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text that identifies a license.

    A *phrase* must match word for word. A *notice* may match approximately, but its ``key``, the words that
    distinguish it from similar notices, must match exactly. Matching ignores case and punctuation.
    """

    label: str
    text: str
    key: str = ""
    is_phrase: bool = False


# Names of the most common license families.
PHRASE_TEMPLATES = (
    LicenseTemplate("gpl", "gnu general public license", is_phrase=True),
    LicenseTemplate("apache", "apache license", is_phrase=True),
    LicenseTemplate("cc-by", "cc by", is_phrase=True),
    LicenseTemplate("mit", "mit license", is_phrase=True),
)

# GNU licenses as (label, name, version) and Creative Commons licenses as (code, name).
GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
CREATIVE_COMMONS_LICENSES = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

# Common one-line license statements and the opening words of the official license notices.
NOTICE_TEMPLATES = (
    *(
        LicenseTemplate(
            label,
            f"licensed under the {name}, version {version}",
            f"{name}, version {version}",
        )
        for label, name, version in GNU_LICENSES
    ),
    *(
        LicenseTemplate(
            label,
            f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
            f"by the Free Software Foundation, either version {version} of the License",
            f"{name} as published by the Free Software Foundation, either version {version} of",
        )
        for label, name, version in GNU_LICENSES
    ),
    *(
        LicenseTemplate(
            f"cc-{code}-4.0", f"licensed under CC {code} 4.0", f"CC {code} 4.0"
        )
        for code, _ in CREATIVE_COMMONS_LICENSES
    ),
    *(
        LicenseTemplate(
            f"cc-{code}-4.0",
            f"Creative Commons {name} 4.0 International License",
            f"Commons {name} 4.0",
        )
        for code, name in CREATIVE_COMMONS_LICENSES
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        "Apache License, Version 2.0",
    ),
    LicenseTemplate("mit", "Released under the MIT License", "the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = (*PHRASE_TEMPLATES, *NOTICE_TEMPLATES)
