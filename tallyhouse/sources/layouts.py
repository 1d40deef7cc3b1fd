"""Layouts of the three export types: header positions, column mappings and merge keys."""

from dataclasses import dataclass, replace
from enum import Enum
from typing import NamedTuple

from tallyhouse.functions.money import AMOUNT_TYPE

# Placeholder for the marketplace name in headers that include it.
_MARKETPLACE_PLACEHOLDER = "platform"

STORE_ATTRIBUTES = ["store_id", "country", "currency", "platform", "store"]


class CellFormat(Enum):
    """The format of a column's raw cell values."""

    TEXT = "text"
    TIME = "time"
    QUANTITY = "quantity"
    GROUPED = "grouped_amount"
    DECIMAL = "decimal_amount"

    @property
    def sql_type(self) -> str:
        return {TEXT: "string", TIME: "timestamp_ntz", QUANTITY: "bigint"}.get(
            self, AMOUNT_TYPE
        )


TEXT, TIME, QUANTITY, GROUPED, DECIMAL = CellFormat


class Field(NamedTuple):
    name: str
    form: CellFormat
    header: str


class Dialect(NamedTuple):
    """Marketplace-specific settings: the name used in headers and any non-ISO timestamp formats."""

    marketplace: str = _MARKETPLACE_PLACEHOLDER
    time_formats: tuple[str, ...] = ()


@dataclass(frozen=True)
class Layout:
    """The layout of one export type and its target table.

    A new export replaces stored rows with the same `merge_key` (case-insensitive) and the same
    date in the `dated_by` column. `months` maps each month column to its source timestamp column;
    the first is the partition column. `sheets` lists the worksheets to read, defaulting to the
    first sheet. If `sequenced` is set, the statement's row order is preserved in txn_seq.
    """

    kind: str
    table: str
    header_row: int
    fields: tuple[Field, ...]
    months: tuple[tuple[str, str], ...]
    merge_key: tuple[str, ...]
    control_amount: str
    sheets: tuple[str, ...] = ()
    sequenced: bool = False
    time_formats: tuple[str, ...] = ()

    @property
    def month(self) -> str:
        return self.months[0][0]

    @property
    def dated_by(self) -> str:
        return self.months[0][1]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    def fields_of(self, *formats: CellFormat) -> list[Field]:
        return [field for field in self.fields if not formats or field.form in formats]

    def names(self, *formats: CellFormat) -> list[str]:
        """Return column names in export order, optionally filtered by cell format."""
        return [field.name for field in self.fields_of(*formats)]

    def in_dialect(self, dialect: Dialect) -> "Layout":
        """Return a copy with the dialect's headers and time formats. Column names are unchanged."""
        fields = (
            field._replace(
                header=field.header.replace(
                    _MARKETPLACE_PLACEHOLDER, dialect.marketplace.lower()
                )
            )
            for field in self.fields
        )
        return replace(self, fields=tuple(fields), time_formats=dialect.time_formats)

    @property
    def types(self) -> dict[str, str]:
        """SQL types by column name, excluding derived month columns and store attributes."""
        sequence_types = {"txn_seq": "bigint"} if self.sequenced else {}
        return (
            sequence_types
            | {"folder_id": "string"}
            | {f.name: f.form.sql_type for f in self.fields}
        )

    @property
    def added_columns(self) -> list[str]:
        """The string columns prepended to the parsed columns during a load."""
        return [*dict(self.months), *STORE_ATTRIBUTES]

    @property
    def stored_columns(self) -> list[str]:
        return [*self.added_columns, *self.types]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.types.items())


def _fields(*specs: tuple[str, CellFormat, str]) -> tuple[Field, ...]:
    return tuple(Field(*spec) for spec in specs)


# The headers below are the marketplace's original headers, lowercased and in export order.

ORDERS = Layout(
    kind="order",
    table="order_lines",
    header_row=1,
    months=(("month_order", "order_creation_time"),),
    merge_key=("folder_id", "order_number"),
    control_amount="total_product_price",
    fields=_fields(
        ("order_number", TEXT, "no. pesanan"),
        ("order_status", TEXT, "status pesanan"),
        ("cancellation_reason", TEXT, "alasan pembatalan"),
        ("cancellation_return_status", TEXT, "status pembatalan/ pengembalian"),
        ("tracking_number", TEXT, "no. resi"),
        ("shipping_option", TEXT, "opsi pengiriman"),
        ("counter_pickup_option", TEXT, "antar ke counter/ pick-up"),
        (
            "order_delivery_deadline",
            TIME,
            "pesanan harus dikirimkan sebelum (menghindari keterlambatan)",
        ),
        ("scheduled_delivery_time", TIME, "waktu pengiriman diatur"),
        ("order_creation_time", TIME, "waktu pesanan dibuat"),
        ("payment_time", TIME, "waktu pembayaran dilakukan"),
        ("payment_method", TEXT, "metode pembayaran"),
        ("parent_sku", TEXT, "sku induk"),
        ("product_name", TEXT, "nama produk"),
        ("sku_reference_number", TEXT, "nomor referensi sku"),
        ("variant_name", TEXT, "nama variasi"),
        ("initial_price", GROUPED, "harga awal"),
        ("price_after_discount", GROUPED, "harga setelah diskon"),
        ("quantity", QUANTITY, "jumlah"),
        ("returned_quantity", QUANTITY, "returned quantity"),
        ("total_product_price", GROUPED, "total harga produk"),
        ("total_discount", GROUPED, "total diskon"),
        ("seller_discount", GROUPED, "diskon dari penjual"),
        ("platform_discount", GROUPED, "diskon dari platform"),
        ("product_weight", TEXT, "berat produk"),
        ("ordered_product_quantity", QUANTITY, "jumlah produk di pesan"),
        ("total_weight", TEXT, "total berat"),
        ("seller_borne_voucher", GROUPED, "voucher ditanggung penjual"),
        ("coin_cashback", GROUPED, "cashback koin"),
        ("platform_borne_voucher", GROUPED, "voucher ditanggung platform"),
        ("discount_package", TEXT, "paket diskon"),
        ("platform_discount_package", GROUPED, "paket diskon (diskon dari platform)"),
        ("seller_discount_package", GROUPED, "paket diskon (diskon dari penjual)"),
        ("platform_coin_deduction", GROUPED, "potongan koin platform"),
        ("credit_card_discount", GROUPED, "diskon kartu kredit"),
        ("buyer_paid_shipping_cost", GROUPED, "ongkos kirim dibayar oleh pembeli"),
        ("estimated_shipping_deduction", GROUPED, "estimasi potongan biaya pengiriman"),
        ("return_shipping_cost", GROUPED, "ongkos kirim pengembalian barang"),
        ("total_payment", GROUPED, "total pembayaran"),
        ("estimated_shipping_cost", GROUPED, "perkiraan ongkos kirim"),
        ("buyer_note", TEXT, "catatan dari pembeli"),
        ("note", TEXT, "catatan"),
        ("buyer_username", TEXT, "username (pembeli)"),
        ("recipient_name", TEXT, "nama penerima"),
        ("phone_number", TEXT, "no. telepon"),
        ("shipping_address", TEXT, "alamat pengiriman"),
        ("city_district", TEXT, "kota/kabupaten"),
        ("province", TEXT, "provinsi"),
        ("order_completion_time", TIME, "waktu pesanan selesai"),
    ),
)

INCOME = Layout(
    kind="income",
    table="income_released",
    header_row=6,
    sheets=("Income", *(f"Income - {number}" for number in range(1, 11))),
    months=(
        ("month_income", "fund_release_date"),
        ("month_order", "order_creation_time"),
    ),
    merge_key=("folder_id", "order_number"),
    control_amount="total_income",
    fields=_fields(
        ("row_index", TEXT, "no."),
        ("order_number", TEXT, "no. pesanan"),
        ("submission_number", TEXT, "no. pengajuan"),
        ("buyer_username", TEXT, "username (pembeli)"),
        ("order_creation_time", TIME, "waktu pesanan dibuat"),
        ("buyer_payment_method", TEXT, "metode pembayaran pembeli"),
        ("fund_release_date", TIME, "tanggal dana dilepaskan"),
        ("original_product_price", GROUPED, "harga asli produk"),
        ("total_product_discount", GROUPED, "total diskon produk"),
        ("buyer_refund_amount", GROUPED, "jumlah pengembalian dana ke pembeli"),
        ("platform_product_discount", GROUPED, "diskon produk dari platform"),
        ("seller_borne_voucher_discount", GROUPED, "diskon voucher ditanggung penjual"),
        (
            "seller_borne_cashback_coins",
            GROUPED,
            "cashback koin yang ditanggung penjual",
        ),
        ("shipping_paid_by_buyer", GROUPED, "ongkir dibayar pembeli"),
        (
            "shipping_discount_borne_by_courier",
            GROUPED,
            "diskon ongkir ditanggung jasa kirim",
        ),
        ("platform_free_shipping", GROUPED, "gratis ongkir dari platform"),
        (
            "shipping_fees_forwarded_to_courier",
            GROUPED,
            "ongkir yang diteruskan oleh platform ke jasa kirim",
        ),
        ("return_shipping_cost", GROUPED, "ongkos kirim pengembalian barang"),
        ("shipping_fee_refund", GROUPED, "pengembalian biaya kirim"),
        ("ams_commission_fee", GROUPED, "biaya komisi ams"),
        ("administration_fee", GROUPED, "biaya administrasi"),
        (
            "service_fee_incl_vat_11_percent",
            GROUPED,
            "biaya layanan (termasuk ppn 11%)",
        ),
        ("premium_fee", GROUPED, "premi"),
        ("program_fee", GROUPED, "biaya program"),
        ("credit_card_fee", GROUPED, "biaya kartu kredit"),
        ("campaign_fee", GROUPED, "biaya kampanye"),
        ("import_vat_income_tax", GROUPED, "bea masuk, ppn & pph"),
        ("total_income", GROUPED, "total penghasilan"),
        ("voucher_code", TEXT, "kode voucher"),
        ("compensation", GROUPED, "kompensasi"),
        ("seller_free_shipping_promo", GROUPED, "promo gratis ongkir dari penjual"),
        ("courier_service", TEXT, "jasa kirim"),
        ("courier_name", TEXT, "nama kurir"),
        ("unnamed_column_33", TEXT, "unnamed: 33"),
        ("refund_to_buyer", GROUPED, "pengembalian dana ke pembeli"),
        (
            "pro_rata_coin_refund_for_return",
            GROUPED,
            "pro-rata koin yang ditukarkan untuk pengembalian barang",
        ),
        (
            "pro_rata_platform_voucher_for_return",
            GROUPED,
            "pro-rata voucher platform untuk pengembalian barang",
        ),
        (
            "pro_rated_bank_promo_for_return",
            GROUPED,
            "pro-rated bank payment channel promotion  for return refund items",
        ),
        (
            "pro_rated_platform_promo_for_return",
            GROUPED,
            "pro-rated platform payment channel promotion  for return refund items",
        ),
    ),
)

WALLET = Layout(
    kind="wallet",
    table="wallet_ledger",
    header_row=18,
    sequenced=True,
    months=(("month_wallet", "transaction_date"),),
    merge_key=(
        "folder_id",
        "transaction_type",
        "description",
        "order_number",
        "transaction_category",
    ),
    control_amount="amount",
    fields=_fields(
        ("transaction_date", TIME, "tanggal transaksi"),
        ("transaction_type", TEXT, "tipe transaksi"),
        ("description", TEXT, "deskripsi"),
        ("order_number", TEXT, "no. pesanan"),
        ("transaction_category", TEXT, "jenis transaksi"),
        ("amount", DECIMAL, "jumlah"),
        ("status", TEXT, "status"),
        ("ending_balance", DECIMAL, "saldo akhir"),
    ),
)

LAYOUTS = (ORDERS, INCOME, WALLET)
KINDS = tuple(layout.kind for layout in LAYOUTS)
