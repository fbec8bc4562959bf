"""Look up a job function by name across the job modules."""

from panelkit.jobs import counties, elections, states, tables, world

MODULES = [world, states, counties, elections, tables]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
