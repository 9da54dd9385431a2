"""Open a non-local SQLite database through a callback that reads byte ranges.

This uses SQLite's public virtual file system (VFS) API, which Python's ``sqlite3`` does not wrap. SQLite requests only
the pages that a statement needs, so a task can read its split of a remote file of any size.
"""

import ctypes
import sqlite3
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

_OK = 0
_IO_ERROR = 10
_NOT_FOUND = 12
_SHORT_READ = 522
# The version 1 methods of sqlite3_vfs and sqlite3_io_methods, in declaration order.
_VFS_METHODS = """
    xOpen xDelete xAccess xFullPathname xDlOpen xDlError xDlSym xDlClose xRandomness xSleep xCurrentTime xGetLastError
""".split()
_FILE_METHODS = """
    xClose xRead xWrite xTruncate xSync xFileSize xLock xUnlock xCheckReservedLock xFileControl xSectorSize
    xDeviceCharacteristics
""".split()


def is_supported() -> bool:
    """Return whether the linked SQLite supports registering a VFS. Some static builds do not export the symbol."""
    return hasattr(_load_sqlite_library(), "sqlite3_vfs_register")


@contextmanager
def connect(
    read: Callable[[int, int], bytes], size: int
) -> Iterator[sqlite3.Connection]:
    """Open a read-only connection to a database of ``size`` bytes, backed by ``read(offset, length)``.

    If ``read`` raises, the statement that triggered it fails and the original exception is re-raised.
    """
    library = _load_sqlite_library()
    vfs_name = f"lapwise-{uuid.uuid4().hex}"
    read_errors = []
    vfs = _build_vfs(library, vfs_name, _build_file_methods(read, size, read_errors))
    library.sqlite3_vfs_register(ctypes.byref(vfs), 0)
    try:
        # An immutable database needs no locks or journal, and with in-memory temp storage no other file is opened.
        with closing(
            sqlite3.connect(f"file:/{vfs_name}?vfs={vfs_name}&immutable=1", uri=True)
        ) as database:
            database.execute("PRAGMA temp_store = MEMORY")
            yield database
    except sqlite3.Error as error:
        if read_errors:
            raise read_errors[0] from error
        raise
    finally:
        library.sqlite3_vfs_unregister(ctypes.byref(vfs))


def _load_sqlite_library() -> ctypes.CDLL:
    """Load the SQLite library that the ``sqlite3`` module is linked against."""
    return ctypes.CDLL(
        getattr(sys.modules[sqlite3.connect.__module__], "__file__", None)
    )


def _build_file_methods(
    read: Callable[[int, int], bytes], size: int, read_errors: list[BaseException]
) -> ctypes.Structure:
    @ctypes.CFUNCTYPE(
        ctypes.c_int, ctypes.c_void_p, ctypes.c_void_p, ctypes.c_int, ctypes.c_int64
    )
    def read_into(file: int, buffer: int, length: int, offset: int) -> int:
        try:
            data = read(offset, length)
        except BaseException as error:
            read_errors.append(error)
            return _IO_ERROR
        ctypes.memmove(buffer, data.ljust(length, b"\0"), length)
        return _OK if len(data) == length else _SHORT_READ

    @ctypes.CFUNCTYPE(ctypes.c_int, ctypes.c_void_p, ctypes.POINTER(ctypes.c_int64))
    def get_file_size(file: int, size_ptr) -> int:
        size_ptr[0] = size
        return _OK

    stub_type = ctypes.CFUNCTYPE(ctypes.c_int)
    methods = dict.fromkeys(_FILE_METHODS, stub_type(lambda: _OK))
    methods |= {
        "xRead": read_into,
        "xFileSize": get_file_size,
        "xFileControl": stub_type(lambda: _NOT_FOUND),
    }

    class IoMethods(ctypes.Structure):
        _fields_ = [
            ("iVersion", ctypes.c_int),
            *((name, type(method)) for name, method in methods.items()),
        ]

    return IoMethods(iVersion=1, **methods)


def _build_vfs(
    library: ctypes.CDLL, name: str, methods: ctypes.Structure
) -> ctypes.Structure:
    """Copy the default VFS under a new name, overriding ``xOpen`` so that files use the given I/O methods."""

    @ctypes.CFUNCTYPE(
        ctypes.c_int, ctypes.c_void_p, ctypes.c_char_p, ctypes.POINTER(ctypes.c_void_p)
    )
    def open_file(vfs: int, path: bytes, file) -> int:
        file[0] = ctypes.addressof(methods)
        return _OK

    fields = [
        *((field, ctypes.c_int) for field in ("iVersion", "szOsFile", "mxPathname")),
        *(
            ("pNext", ctypes.c_void_p),
            ("zName", ctypes.c_char_p),
            ("pAppData", ctypes.c_void_p),
        ),
        *(
            (field, type(open_file) if field == "xOpen" else ctypes.c_void_p)
            for field in _VFS_METHODS
        ),
    ]

    class Vfs(ctypes.Structure):
        _fields_ = fields

    library.sqlite3_vfs_find.restype = ctypes.c_void_p
    vfs = Vfs.from_buffer_copy(Vfs.from_address(library.sqlite3_vfs_find(None)))
    vfs.iVersion, vfs.pNext, vfs.zName, vfs.xOpen = 1, None, name.encode(), open_file
    return vfs
