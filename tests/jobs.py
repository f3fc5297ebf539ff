"""Look up a job function by name across the plan modules."""
from flowlab.plans import detection, features, monitoring, preparation, promotion, streams

MODULES = (preparation, features, detection, promotion, monitoring, streams)


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)
