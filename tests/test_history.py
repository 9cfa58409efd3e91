import random
from datetime import datetime, timedelta

from authlens.operators.history import attempt_history

SCHEMA = "record_hash string, attempted_at timestamp, fan_email_token string, fan_ip string, card_bin string, is_approved boolean"


def test_history_equals_looking_at_every_earlier_attempt(spark):
    """Made up: few fans, addresses and cards over two months, many exactly a day or hour apart."""
    pick, start, rows = random.Random(6), datetime(2026, 7, 1), []
    for i in range(900):
        at = start + timedelta(hours=pick.choice([pick.randrange(60 * 24), 24 * pick.randrange(60), 5 + pick.random() * 3]), microseconds=pick.choice([0, 0, 1]))
        rows.append((str(i), at, pick.choice(["a", "b", "c", None]), pick.choice(["1.1.1.1", "2.2.2.2", None]), pick.choice(["4", "5", "6", "7", None]), pick.random() < 0.5))
    found = {r.record_hash: tuple(r)[2:] for r in attempt_history(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for name, at, fan, ip, _, _ in rows:
        before = lambda i, value, **span: [r for r in rows if r[i] == value and at - timedelta(**span) <= r[1] < at]
        fans = [None] * 3 if fan is None else [
            len(before(2, fan, hours=24)), sum(not r[5] for r in before(2, fan, days=7)), len({r[4] for r in before(2, fan, days=30)} - {None})]
        addresses = None if ip is None else len({r[2] for r in before(3, ip, hours=1)} - {None})
        assert found[name] == (*fans, addresses)
