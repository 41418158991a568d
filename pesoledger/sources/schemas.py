"""The declared schemas and keys of the twelve source extracts.

Only primary keys are guaranteed to be non-null and unique. Any other value may be null, and codes
and foreign keys may have no matching row.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
AMOUNT = DecimalType(18, 2)
TIME = TimestampNTZType()


class SchemaMismatch(ValueError):
    """Raised when data does not match its declared columns or types."""


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    # Lookup codes and rates; ``tabla`` names the lookup, ``desde`` and ``hasta`` bound a band.
    "catalogo": make_schema(
        tabla=TEXT, codigo=INT, descripcion=TEXT, valor=AMOUNT, desde=INT, hasta=INT
    ),
    # Customers: buyers, tenants, card holders and, with a ``carreraid``, students.
    "cliente": make_schema(
        numrun=LONG,
        dvrun=TEXT,
        rutcliente=TEXT,
        nombre=TEXT,
        appaterno=TEXT,
        apmaterno=TEXT,
        telefono=LONG,
        celular=LONG,
        mail=TEXT,
        codcomuna=INT,
        estado=TEXT,
        saldo=AMOUNT,
        credito=AMOUNT,
        renta=AMOUNT,
        fecha_inscripcion=TIME,
        fecha_nacimiento=TIME,
        cod_tipo_cliente=INT,
        cod_prof_ofic=INT,
        carreraid=INT,
        tarjetas=ArrayType(
            make_schema(cupo_disp_compra=AMOUNT, fecha_solic_tarjeta=TIME)
        ),
    ),
    # Invoices; ``rutcliente`` is the raw, manually entered customer id.
    "factura": make_schema(
        numfactura=LONG,
        fecha=TIME,
        rutcliente=TEXT,
        neto=AMOUNT,
        iva=AMOUNT,
        total=AMOUNT,
        codpago=INT,
    ),
    # Products, with their cost in dollars.
    "producto": make_schema(
        codproducto=LONG,
        descripcion=TEXT,
        valorcompradolar=AMOUNT,
        totalstock=INT,
        vunitario=AMOUNT,
        procedencia=TEXT,
    ),
    # Properties for rent.
    "propiedad": make_schema(
        nro_propiedad=LONG,
        id_tipo_propiedad=INT,
        valor_arriendo=AMOUNT,
        superficie=AMOUNT,
    ),
    # Employees, with their marital history and their dependants' ids.
    "trabajador": make_schema(
        numrut=LONG,
        dvrut=TEXT,
        nombre=TEXT,
        appaterno=TEXT,
        apmaterno=TEXT,
        direccion=TEXT,
        sueldo_base=AMOUNT,
        comision=AMOUNT,
        fecing=TIME,
        fecnac=TIME,
        id_categoria_t=INT,
        id_sucursal=INT,
        id_ciudad=INT,
        cod_isapre=INT,
        cod_afp=INT,
        id_escolaridad_t=INT,
        cod_profesion=INT,
        est_civil=ArrayType(make_schema(id_estcivil_est=INT, fecter_estcivil=TIME)),
        asignacion_familiar=ArrayType(LONG),
    ),
    # Concert ticket sales; ``numrut_t`` is the seller.
    "tickets_concierto": make_schema(
        nro_ticket=LONG, numrut_t=LONG, monto_ticket=AMOUNT, fecha_ticket=TIME
    ),
    # Ticket commissions: zero or more per ticket.
    "comisiones_ticket": make_schema(nro_ticket=LONG, valor_comision=AMOUNT),
    # Companies that receive consulting.
    "empresa": make_schema(cod_empresa=LONG, nomempresa=TEXT, cod_sector=INT),
    # Consulting engagements, with their end and booking timestamps.
    "asesoria": make_schema(
        id_profesional=LONG,
        cod_empresa=LONG,
        honorario=AMOUNT,
        fin_asesoria=TIME,
        fecha_registro=TIME,
    ),
    # Library books, with the ids of their copies.
    "libro": make_schema(libroid=LONG, nombre_libro=TEXT, ejemplares=ArrayType(LONG)),
    # Library loans, with their start, due and return timestamps.
    "prestamo": make_schema(
        prestamoid=LONG,
        libroid=LONG,
        alumnoid=LONG,
        fecha_inicio=TIME,
        fecha_termino=TIME,
        fecha_entrega=TIME,
    ),
}

# Commissions and engagements have no primary key.
PRIMARY_KEYS = {
    "catalogo": ["tabla", "codigo"],
    "cliente": ["numrun"],
    "factura": ["numfactura"],
    "producto": ["codproducto"],
    "propiedad": ["nro_propiedad"],
    "trabajador": ["numrut"],
    "tickets_concierto": ["nro_ticket"],
    "empresa": ["cod_empresa"],
    "libro": ["libroid"],
    "prestamo": ["prestamoid"],
}

# Foreign keys between the large tables, as (child table, column, parent table).
FOREIGN_KEYS = (
    ("tickets_concierto", "numrut_t", "trabajador"),
    ("comisiones_ticket", "nro_ticket", "tickets_concierto"),
    ("asesoria", "id_profesional", "trabajador"),
    ("asesoria", "cod_empresa", "empresa"),
    ("prestamo", "libroid", "libro"),
    ("prestamo", "alumnoid", "cliente"),
)

# Each table's coded columns, mapped to the lookup in ``catalogo`` that should contain their codes.
CODED_COLUMNS = {
    "trabajador": {
        "id_categoria_t": "tipo_trabajador",
        "id_sucursal": "sucursal",
        "id_ciudad": "comuna_ciudad",
        "cod_isapre": "isapre",
        "cod_afp": "afp",
        "id_escolaridad_t": "bono_escolar",
        "cod_profesion": "profesion",
    },
    "cliente": {
        "cod_tipo_cliente": "tipo_cliente",
        "cod_prof_ofic": "profesion_oficio",
        "carreraid": "carrera",
    },
    "propiedad": {"id_tipo_propiedad": "tipo_propiedad"},
}

# Coded fields nested in arrays, as (table, array column, struct field, lookup name).
CODED_LIST_FIELDS = (("trabajador", "est_civil", "id_estcivil_est", "estado_civil"),)
