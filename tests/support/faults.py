"""Fault injection helpers that simulate an application crash at a chosen point in a job."""

import itertools
from unittest import mock


class Stopped(Exception):
    pass


def inject_failure(target, method_name, call=1, when=lambda *args: True, after=False):
    """Return a patcher that raises ``Stopped`` on the ``call``-th call matching ``when``.

    If ``after`` is true, the original method runs before the exception is raised.
    """
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def failing_wrapper(*args, **kwargs):
        if not (when(*args) and next(call_counter) == call):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped(method_name)

    return mock.patch.object(target, method_name, failing_wrapper)


def match_table(table_name):
    """Return a ``when`` predicate that matches method calls on the given table."""
    return lambda table, *args: table.path.endswith(f"/{table_name}")
