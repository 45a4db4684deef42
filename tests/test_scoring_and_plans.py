"""Scorer failures and plan properties."""

import json
import math
import os
import sys
import threading
import time
import zlib

from pyspark import cloudpickle
from pyspark.sql import functions as F

from pulsebank.functions import rules as R
from pulsebank.plans import jobs as J

# the stub scorer below runs in Python workers, which do not import this test module
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StubScorer:
    """In-process stand-in for a scoring service: answers, raises or stalls by request."""

    def __call__(self, request: str) -> dict:
        body = json.loads(request)
        if body["customerId"] == "raise":
            raise RuntimeError("service error")
        if body["customerId"] == "stall":
            time.sleep(1.0)
        return {"intentClass": "INVESTMENT", "riskScore": 0.25, "opportunityScore": 0.75}


def test_request_never_carries_the_label(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    req = J.score_requests(spark, root).limit(50).collect()
    for r in req:
        body = json.loads(r["request"])
        assert set(body) == {
            "transactionId", "customerId", "eventType", "amount", "description", "categoryCode", "detectedPatterns",
            "currentBalance", "estimatedMonthlyIncome", "hasInvestments", "hasMortgage", "segment",
        }


def test_batch_decision_plan_has_no_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = J.decide(spark, root)._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_decision_looks_each_pattern_up_once():
    assert str(R.decide_urgency(F.col("patterns"))).count("substring_index") == 1
    assert str(R.decide_action(F.col("patterns"))).count("substring_index") == 1
