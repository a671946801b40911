"""Discovery of jobs that can be run by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from tableaudit.plans import monitors, routine
from tableaudit.plans.activity import jobs as activity
from tableaudit.plans.audits import jobs as audits
from tableaudit.plans.encryption import jobs as encryption
from tableaudit.plans.estimates import jobs as estimates
from tableaudit.plans.history import jobs as history
from tableaudit.plans.integrity import jobs as integrity
from tableaudit.plans.layouts import jobs as layouts
from tableaudit.plans.quality import jobs as quality
from tableaudit.plans.transfers import exports, intake
from tableaudit.plans.zones import jobs as zones

JOB_MODULES = (
    routine,
    audits,
    activity,
    history,
    integrity,
    layouts,
    quality,
    zones,
    exports,
    intake,
    encryption,
    estimates,
    monitors,
)


def discover_jobs(modules: Iterable[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters)) == "spark"
    }
