"""Default templates for license scanning: license names and standard notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A ``text`` to match and its ``label``. Braces mark key phrases; at least one is required."""

    name: str
    label: str
    text: str


# Name-only templates for the three most common license families.
FAMILY_NAME_TEMPLATES = (
    LicenseTemplate("mit-name", "mit", "{MIT License}"),
    LicenseTemplate("apache-name", "apache", "{Apache License}"),
    LicenseTemplate("gpl-name", "gpl", "{General Public License}"),
)

# Other license names, and the opening text of the notices that licenses ask authors to include.
NOTICE_TEMPLATES = (
    LicenseTemplate("lgpl-name", "lgpl", "GNU {Lesser General Public License}"),
    LicenseTemplate("agpl-name", "agpl", "GNU {Affero General Public License}"),
    LicenseTemplate("mpl-name", "mpl", "{Mozilla Public License}"),
    LicenseTemplate("epl-name", "epl", "{Eclipse Public License}"),
    LicenseTemplate("bsd-name", "bsd", "{BSD License}"),
    LicenseTemplate("cc0-name", "cc0", "{CC0 1.0}"),
    LicenseTemplate("cc-by-code", "cc-by", "{CC BY 4.0}"),
    LicenseTemplate("cc-by-sa-code", "cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-nc-code", "cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate("cc-by-nd-code", "cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-name", "cc-by", "{Creative Commons Attribution 4.0}"),
    LicenseTemplate(
        "cc-by-sa-name", "cc-by-sa", "{Creative Commons Attribution-ShareAlike}"
    ),
    LicenseTemplate(
        "cc-by-nc-name", "cc-by-nc", "{Creative Commons Attribution-NonCommercial}"
    ),
    LicenseTemplate(
        "cc-by-nd-name", "cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"
    ),
    LicenseTemplate("rights-reserved", "all-rights-reserved", "{All rights reserved}"),
    LicenseTemplate(
        "mit-notice",
        "mit",
        """{Permission is hereby granted}, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        {without restriction}, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    LicenseTemplate(
        "apache-notice",
        "apache",
        """Licensed under the {Apache License}, Version 2.0 (the "License"); you may not use this
        file except {in compliance with the License}. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "gpl-notice",
        "gpl",
        """This program is {free software}: you can redistribute it and/or modify it under the terms
        of the {GNU General Public License} as published by the Free Software Foundation""",
    ),
    LicenseTemplate(
        "bsd-notice",
        "bsd",
        """{Redistribution and use} in source and binary forms, with or without modification,
        {are permitted} provided that the following conditions are met""",
    ),
    LicenseTemplate(
        "isc-notice",
        "isc",
        """{Permission to use}, copy, modify, and/or distribute this software for any purpose
        {with or without fee is hereby granted}, provided that the above copyright notice and this
        permission notice appear in all copies""",
    ),
    LicenseTemplate(
        "unlicense-notice",
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)

TEMPLATES = FAMILY_NAME_TEMPLATES + NOTICE_TEMPLATES
