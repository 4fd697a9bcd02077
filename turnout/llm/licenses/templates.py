"""License family definitions: the names used in notices and excerpts from the published license texts."""

from __future__ import annotations

from typing import NamedTuple

UNKNOWN = "unknown"


class LicenseFamily(NamedTuple):
    """A license family's names, used in phrases such as "released under ...", and its standalone statements."""

    names: tuple[str, ...]
    statements: tuple[str, ...] = ()


def _make_creative_commons_family(code: str, terms: str) -> LicenseFamily:
    return LicenseFamily(
        (
            f"CC {code}",
            f"Creative Commons {terms}",
            f"creativecommons.org/licenses/{code.lower()}",
        )
    )


def _make_gnu_family(code: str, name: str) -> LicenseFamily:
    return LicenseFamily(
        (
            name,
            f"GNU {code}",
            f"{code}-2",
            f"{code}-3.0",
            f"{code}v2",
            f"{code}v3",
            f"{code} license",
        )
    )


LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT Licence", "Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "License: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License, Version 2.0",
            "Apache License",
            "Apache Software License",
            "Apache-2.0",
        ),
        ("You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        (
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted",
        ),
    ),
    "GPL": _make_gnu_family("GPL", "GNU General Public License"),
    "LGPL": _make_gnu_family("LGPL", "GNU Lesser General Public License"),
    "AGPL": _make_gnu_family("AGPL", "GNU Affero General Public License"),
    "MPL": LicenseFamily(("Mozilla Public License", "MPL-2.0", "MPL-1.1")),
    "EPL": LicenseFamily(("Eclipse Public License", "EPL-2.0", "EPL-1.0")),
    "CC-BY": _make_creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _make_creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _make_creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": _make_creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": _make_creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _make_creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "public-domain": LicenseFamily(
        ("CC0", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "Dedicated to the public domain",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "No part of this publication may be reproduced without prior written permission",
        ),
    ),
}

# Format strings for notices that refer to a license by name.
PHRASES = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under a {} license",
    "This file is distributed under the terms of the {}",
    "Text is available under the {}",
    "You can redistribute it and/or modify it under the terms of the {} as published",
    "Use of this source code is governed by a {} that can be found in the LICENSE file",
    "SPDX-License-Identifier: {}",
    "License: {}",
)
VERSIONS = (
    "",
    "",
    "",
    " 4.0",
    " 3.0",
    ", version 2",
    ", version 3",
    " v2.1 or later",
    " 4.0 International",
)

# Negative examples that share vocabulary with license notices.
HARD_NEGATIVES = (
    "She renewed her driving license under the new rules",
    "The pub is licensed to sell wine to the general public",
    "Researchers at MIT released a study",
    "The Apache server was updated to version 2.4",
    "The gnu is a large antelope",
    "All seats are reserved and human rights apply to all",
    "The eclipse drew a large public",
    "Mozilla released a new version",
    "Creative writing is taught in the commons",
    "Please cc the team and reply by Monday",
    "The domain is open to the public",
    "Permission was granted to use the hall free of charge",
)
