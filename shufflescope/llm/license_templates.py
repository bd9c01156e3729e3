"""Licence names and notice templates used for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and its label. Notices in a family differ by only a few words, so the best match is used."""

    label: str
    family: str
    text: str


# Licence names matched as consecutive words, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_LICENSES = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_GNU_NOTICES = (
    "licensed under the GNU {} Public License, version",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License"
    " as published by the Free Software Foundation",
)

_CREATIVE_COMMONS_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NOTICES = (
    "licensed under CC {code} 4.0",
    "licensed under a Creative Commons {name} 4.0 International License",
)

# Standard one-line notices and key sentences from the published licence texts.
_OTHER_NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "cc0": (
        "has waived all copyright and related or neighboring rights to this work",
        "CC0 1.0 Universal",
    ),
    "all-rights-reserved": ("All rights reserved",),
}

TEMPLATES = (
    *(
        Template(label, "gnu", notice.format(name))
        for label, name in _GNU_LICENSES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        Template(f"cc-{code}", "creative-commons", notice.format(code=code, name=name))
        for code, name in _CREATIVE_COMMONS_LICENSES.items()
        for notice in _CREATIVE_COMMONS_NOTICES
    ),
    *(
        Template(label, label, notice)
        for label, notices in _OTHER_NOTICES.items()
        for notice in notices
    ),
)
