"""Sender roles of chat messages, decided by ids rather than by the app name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three role labels, exactly as stored in the gold table.
COURIER = "Courier"
CUSTOMER = "Customer"
UNIDENTIFIED = "Unidentified user type"


def sender_role(from_id="from_id", courier_id="courier_id", customer_id="customer_id") -> Column:
    """'Courier' when the sender is the order's courier, else 'Customer' when it is the customer.

    The courier test comes first, so a staff account that is both gets 'Courier'. A NULL
    ``from_id`` (or NULL participant ids) compares as unknown and falls through to
    'Unidentified user type'; support agents end there too.
    """
    sender = F.col(from_id) if isinstance(from_id, str) else from_id
    courier = F.col(courier_id) if isinstance(courier_id, str) else courier_id
    customer = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    return (
        F.when(sender == courier, F.lit(COURIER))
        .when(sender == customer, F.lit(CUSTOMER))
        .otherwise(F.lit(UNIDENTIFIED))
    )
