"""Places of stored members in a ZIP archive, read from its directories alone."""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple


class Member(NamedTuple):
    name: str
    offset: int
    size: int


def _at(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def _directory(file: BinaryIO, size: int) -> tuple[int, int]:
    """Offset and size of the central directory."""
    start = max(0, size - 65_557)  # the end record and the longest comment
    tail = _at(file, start, size - start)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP archive: it has no end record")
    length, offset = struct.unpack_from("<II", tail, end + 12)
    locator = start + end - 20
    if locator >= 0 and (found := _at(file, locator, 20)).startswith(b"PK\6\7"):
        record = _at(file, struct.unpack_from("<Q", found, 8)[0], 56)
        length, offset = struct.unpack_from("<QQ", record, 40)
    return offset, length


def stored_members(file: BinaryIO, size: int) -> list[Member]:
    """All members that are stored without compression, with the place of their bytes."""
    offset, length = _directory(file, size)
    directory, at, members = _at(file, offset, length), 0, []
    while directory[at : at + 4] == b"PK\1\2":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the values that don't fit above, in this order
                large = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(large) if full == 0xFFFFFFFF else full
                packed = next(large) if packed == 0xFFFFFFFF else packed
                header = next(large) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == 0:
            local = _at(file, header, 30)
            members.append(Member(name, header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed))
        at += 46 + n_name + n_extra + n_comment
    return members
