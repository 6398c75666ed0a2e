"""Phrases and notice templates for license detection. Labels are the licenses' common short names."""

from dataclasses import dataclass

# Phrases that identify a license wherever their words appear consecutively.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice. A nearby word from `unless` indicates a related license and rejects a match."""

    label: str
    text: str
    unless: tuple[str, ...] = ()


_GNU_VARIANT_WORDS = ("lesser", "affero")
_CC_RESTRICTION_WORDS = (
    "nc",
    "nd",
    "sa",
    "noncommercial",
    "noderivatives",
    "sharealike",
)

# Common one-line license statements and the opening text of standard license notices.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "Released under the MIT License"),
    LicenseTemplate("mit", "Licensed under the MIT License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    LicenseTemplate("apache-2", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "gpl-2", "under the GNU General Public License, version 2", _GNU_VARIANT_WORDS
    ),
    LicenseTemplate(
        "gpl-3", "under the GNU General Public License, version 3", _GNU_VARIANT_WORDS
    ),
    LicenseTemplate("lgpl", "under the GNU Lesser General Public License"),
    LicenseTemplate("agpl", "under the GNU Affero General Public License"),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("cc-by", "Licensed under CC BY 4.0", _CC_RESTRICTION_WORDS),
    LicenseTemplate(
        "cc-by", "Creative Commons Attribution License", _CC_RESTRICTION_WORDS
    ),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA", ("nc",)),
    LicenseTemplate(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike", ("noncommercial",)
    ),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
