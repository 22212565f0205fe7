import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from fleetlake.session import build_session, shared_dir
    work = tempfile.mkdtemp(prefix="fleetlake-tests-")
    session = build_session("local[4]", app="fleetlake-tests", shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": os.path.join(work, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)  # the configured checkpoint folder, or a fresh local one when none is set
    yield session


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="fleetlake-case-")

