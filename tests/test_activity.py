"""Jobs on how files arrive and get loaded, on made-up rows."""

import datetime as dt

import pytest
from loadclock.streaming import extracts as E
from test_followup import found
from test_worked_case import case

__all__ = ["case"]

HEADER = "load_id,file_name,source_name,file_size,map_name,records_written,load_start,load_end,note\n"
LINE = "7,a,b,1,m,2,2025-01-06 10:00:00,2025-01-06 11:00:00,"


def day(n, hour=0):
    return dt.datetime(2025, 1, n, hour)


@pytest.mark.parametrize("content, reason", [
    (HEADER + LINE + "\nEND,1\n", None),
    (HEADER + "END,0", None),
    ("\ufeff" + HEADER.replace("\n", "\r\n") + LINE + '"two\r\nlines, ""quoted"""\r\nEND,1\r\n', None),
    ("", "missing or unknown columns"),
    (HEADER, "cut short"),
    (HEADER + LINE + "\n" + LINE, "cut short"),
    (HEADER + LINE + "\nEND,2\n", "wrong number of attempts"),
    (HEADER + LINE.replace("7,", "x,", 1) + "\nEND,1\n", "value of the wrong type"),
    (HEADER + LINE.replace("-06 10", "-32 10") + "\nEND,1\n", "value of the wrong type"),
    (HEADER + LINE + ",\nEND,1\n", "wrong number of values"),
    (HEADER + LINE + '"open\nEND,1\n', "malformed CSV"),
])
def test_broken_files_are_told_from_whole_ones(content, reason):
    try:
        list(E.attempts(E.decoded(content.encode(), "UTF-8")))
        seen = None
    except E.Unreadable as error:
        seen = str(error)
    assert seen == reason


def test_values_keep_their_text():
    text = HEADER + '7," a ","",,"m ""x""",,2025-01-06 10:00:00,,"1\r\n2"\r\nEND,1'
    (row,) = E.attempts(text)
    assert row == {"load_id": 7, "file_name": " a ", "source_name": "", "file_size": None, "map_name": 'm "x"', "records_written": None,
                   "load_start": day(6, 10), "load_end": None, "note": "1\r\n2"}
    with pytest.raises(E.Unreadable, match="stated encoding"):
        E.decoded("é".encode("cp1252"), "UTF-8")
    assert E.decoded("é".encode("cp1252"), "windows-1252") == "é"
