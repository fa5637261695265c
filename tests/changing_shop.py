"""A synthetic shop dataset with three loads, small enough to verify by hand.

Customer 1 is upgraded and then downgraded. Customer 2 is deleted and reappears with a late-arriving, older version.
Customer 3 and product 2 are permanently deleted. Order 1 is delivered, order 3 is cancelled, and order 2
is reassigned from customer 3 to customer 2 before it is deleted.
"""

from decimal import Decimal
from hashlib import md5

from tests.support import customer, day, order, product

LOAD_TIMES = [day(5), day(10), day(15)]
NOW = day(20)

# id, load day, tier, updated day
_CUSTOMERS = [
    (1, 5, "bronze", 1),
    (1, 10, "gold", 8),
    (1, 15, "silver", 13),
    (2, 5, "silver", 4),
    (2, 15, "bronze", 2),
    (3, 5, "bronze", 1),
    (3, 10, "bronze", 1),
]
# id, load day, category, price, updated day
_PRODUCTS = [
    (1, 5, "light", 5, 1),
    (1, 10, "light", 6, 9),
    (1, 15, "light", 6, 9),
    (2, 5, "wood", 20, 1),
    (2, 10, "wood", 20, 1),
]
# id, load day, customer id, product id, amount, status, created day, updated day
_ORDERS = [
    (1, 5, 1, 1, 10, "pending", 3, 3),
    (1, 10, 1, 1, 10, "shipped", 3, 6),
    (1, 15, 1, 1, 10, "delivered", 3, 12),
    (2, 5, 3, 2, 20, "pending", 4, 4),
    (2, 10, 2, 2, 20, "pending", 4, 7),
    (3, 10, 1, 1, 6, "pending", 9.5, 9.5),
    (3, 15, 1, 1, 6, "cancelled", 9.5, 11),
]

CUSTOMERS = [
    customer(key, day(load_day), tier=tier, updated_at=day(updated_day))
    for key, load_day, tier, updated_day in _CUSTOMERS
]
PRODUCTS = [
    product(
        key,
        day(load_day),
        category=category,
        unit_price=Decimal(price),
        updated_at=day(updated_day),
    )
    for key, load_day, category, price, updated_day in _PRODUCTS
]
ORDERS = [
    order(
        key,
        day(load_day),
        customer_id=customer_id,
        product_id=product_id,
        total_amount=Decimal(amount),
        status=status,
    )
    | {"created_at": day(created_day), "updated_at": day(updated_day)}
    for key, load_day, customer_id, product_id, amount, status, created_day, updated_day in _ORDERS
]
TABLES = {"src_customers": CUSTOMERS, "src_products": PRODUCTS, "src_orders": ORDERS}


def key_of(business_key):
    return md5(str(business_key).encode()).hexdigest()
